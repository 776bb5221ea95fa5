-- Rows and apps per table and run.
SELECT table_name, run_month, count(*) AS row_count, count(DISTINCT appid) AS apps
FROM (
    SELECT 'app_details' AS table_name, run_month, appid FROM app_details
    UNION ALL SELECT 'app_reviews', run_month, appid FROM app_reviews
    UNION ALL SELECT 'app_players', run_month, appid FROM app_players
    UNION ALL SELECT 'processed_ids', run_month, appid FROM processed_ids
)
GROUP BY ALL
