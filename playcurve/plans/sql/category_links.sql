-- The core links to categories.
-- uses: core_tag_tables_load
SELECT appid, tag_id AS category_id, description AS category
FROM core_tag_tables_load WHERE tag_type = 'category'
