-- Child rows without a parent, per foreign key.
SELECT 'fk_players_game' AS constraint_name, count(appid) AS violations,
    count(DISTINCT appid) AS missing_keys
FROM app_players ANTI JOIN app_details USING (appid)
UNION ALL SELECT 'fk_genre_game', count(appid), count(DISTINCT appid)
FROM app_genres ANTI JOIN app_details USING (appid)
UNION ALL SELECT 'fk_category_game', count(appid), count(DISTINCT appid)
FROM app_categories ANTI JOIN app_details USING (appid)
UNION ALL SELECT 'fk_app_genre', count(genre_id), count(DISTINCT genre_id)
FROM app_genres ANTI JOIN genres USING (genre_id)
UNION ALL SELECT 'fk_app_category', count(category_id), count(DISTINCT category_id)
FROM app_categories ANTI JOIN categories USING (category_id)
