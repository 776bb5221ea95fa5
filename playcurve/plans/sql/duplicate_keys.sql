-- Keys with more than one staged row.
SELECT table_name, appid, month, count(*) AS n
FROM (
    SELECT 'app_players' AS table_name, appid, month FROM app_players
    UNION ALL SELECT 'app_details', appid, NULL FROM app_details
    UNION ALL SELECT 'app_reviews', appid, NULL FROM app_reviews
)
GROUP BY ALL HAVING n > 1
