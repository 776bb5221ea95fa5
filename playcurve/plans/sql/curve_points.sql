-- Every point of every 36-month curve that enough games back.
-- uses: aged_facts, latest_details, core_tag_tables_load
WITH membership AS (
    SELECT appid, tag_type AS chart, description AS series FROM core_tag_tables_load
    UNION ALL
    SELECT appid, unnest(['overall', 'price', 'model', 'release_year']),
        unnest(['All Games', price_bucket, model, printf('%04d', year(release_date))])
    FROM latest_details
)
SELECT chart, series, months_since_release, mean(avg_players) AS avg_players,
    count(DISTINCT appid) AS games_sampled
FROM aged_facts JOIN membership USING (appid)
WHERE months_since_release >= 1 AND months_since_release <= 36
GROUP BY chart, series, months_since_release
HAVING games_sampled >= if(chart = 'overall', 25, 10)
