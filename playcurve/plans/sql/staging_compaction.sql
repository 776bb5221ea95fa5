-- Per table and run, the rows that repeat their key's row before, and those that are left.
WITH compared AS (
    SELECT 'app_details' AS table_name, run_month, appid,
        (name, type, is_free, coming_soon, release_date, price, recommendations, developers,
            publishers)
        IS NOT DISTINCT FROM lag((name, type, is_free, coming_soon, release_date, price,
            recommendations, developers, publishers)) OVER (PARTITION BY appid ORDER BY load_seq)
        AS repeats
    FROM app_details
    UNION ALL SELECT 'app_reviews', run_month, appid,
        [num_reviews, review_score, total_positive, total_negative, total_reviews]
        IS NOT DISTINCT FROM lag([num_reviews, review_score, total_positive, total_negative,
            total_reviews]) OVER (PARTITION BY appid ORDER BY load_seq)
    FROM app_reviews
    UNION ALL SELECT 'app_players', run_month, appid,
        month IS NOT NULL AND [avg_players, gain, percent_gain, peak_players]
        IS NOT DISTINCT FROM lag([avg_players, gain, percent_gain, peak_players])
            OVER (PARTITION BY appid, month ORDER BY load_seq)
    FROM app_players
)
SELECT table_name, run_month, count(*) AS rows_before,
    count(appid) FILTER (repeats) AS rows_removed, rows_before - rows_removed AS rows_after,
    count(DISTINCT appid) FILTER (NOT repeats) AS apps_after
FROM compared GROUP BY table_name, run_month
