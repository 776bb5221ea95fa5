-- Apps that a child table names and the details lack.
SELECT table_name, appid, count(*) AS child_rows
FROM (
    SELECT 'app_players' AS table_name, appid FROM app_players
    UNION ALL SELECT 'app_reviews', appid FROM app_reviews
    UNION ALL SELECT 'app_genres', appid FROM app_genres
    UNION ALL SELECT 'app_categories', appid FROM app_categories
)
ANTI JOIN app_details USING (appid)
WHERE appid IS NOT NULL
GROUP BY ALL
