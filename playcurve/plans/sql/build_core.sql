-- What becomes of the staged rows of each core table.
-- uses: core_table_names, core_contents, valid_player_rows
WITH staged AS (
    SELECT 'app_combined_details' AS target, appid::TEXT AS valid_key FROM app_details
    UNION ALL SELECT 'player_metrics', v.appid || ' ' || v.month
        FROM app_players LEFT JOIN valid_player_rows v USING (load_seq)
    UNION ALL SELECT 'genres', genre_id::TEXT FROM genres
    UNION ALL SELECT 'categories', category_id::TEXT FROM categories
    UNION ALL SELECT 'app_genre', appid || ' ' || genre_id FROM app_genres
    UNION ALL SELECT 'app_category', appid || ' ' || category_id FROM app_categories
), counts AS (
    SELECT table_name, count(target) AS staged_rows, count(valid_key) AS valid_rows,
        count(DISTINCT valid_key) AS valid_keys,
        (SELECT count(*) FROM core_contents c WHERE c.table_name = t.table_name) AS core_rows
    FROM core_table_names t LEFT JOIN staged ON target = table_name
    GROUP BY table_name
)
SELECT table_name, staged_rows, staged_rows - valid_rows AS invalid_rows,
    valid_rows - valid_keys AS duplicate_rows, valid_keys - core_rows AS orphan_rows, core_rows
FROM counts
