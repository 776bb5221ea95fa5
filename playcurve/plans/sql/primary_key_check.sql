-- Null and repeated keys per staging table.
WITH staged AS (
    SELECT 'app_details' AS table_name, appid::TEXT AS id FROM app_details
    UNION ALL SELECT 'app_players', appid || ' ' || month FROM app_players
    UNION ALL SELECT 'genres', genre_id::TEXT FROM genres
    UNION ALL SELECT 'categories', category_id::TEXT FROM categories
    UNION ALL SELECT 'app_genres', appid || ' ' || genre_id FROM app_genres
    UNION ALL SELECT 'app_categories', appid || ' ' || category_id FROM app_categories
)
SELECT table_name, coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
    count(id) FILTER (n > 1) AS duplicate_keys,
    coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS surplus_rows,
    null_keys + duplicate_keys = 0 AS passed
FROM unnest(
    ['app_details', 'app_players', 'genres', 'categories', 'app_genres', 'app_categories']
) AS checked (table_name)
LEFT JOIN (SELECT table_name, id, count(*) AS n FROM staged GROUP BY ALL) USING (table_name)
GROUP BY table_name
