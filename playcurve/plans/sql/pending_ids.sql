-- The listed apps that each source has not finished in each run.
SELECT source, run_month, appid, times_listed
FROM (
    SELECT *, unnest((SELECT list(DISTINCT run_month) FROM processed_ids)) AS run_month
    FROM (
        SELECT appid, count(*) AS times_listed, unnest(['details', 'reviews', 'players']) AS source
        FROM game_list WHERE appid IS NOT NULL GROUP BY appid
    )
)
ANTI JOIN processed_ids USING (source, run_month, appid)
