-- The core links to genres.
-- uses: core_tag_tables_load
SELECT appid, tag_id AS genre_id, description AS genre
FROM core_tag_tables_load WHERE tag_type = 'genre'
