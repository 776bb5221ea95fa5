-- The apps as they are once the CSV rows follow the staged ones, and the collected rows those.
-- uses: details_csv_import, reviews_csv_rows, players_csv_import, tag_csv_rows
-- uses: details_collect, reviews_collect, players_collect, app_tags_extract
WITH all_details AS (
    FROM app_details
    UNION ALL BY NAME SELECT *, '2025-04' AS run_month FROM details_csv_import
    UNION ALL BY NAME FROM details_collect
), all_reviews AS (
    FROM app_reviews UNION ALL BY NAME FROM reviews_csv_rows UNION ALL BY NAME FROM reviews_collect
), all_players AS (
    FROM app_players
    UNION ALL BY NAME FROM players_csv_import UNION ALL BY NAME FROM players_collect
), collected_tags AS (
    SELECT *, if(tag_type = 'genre', 'genres', 'categories') AS table_name
    FROM app_tags_extract SEMI JOIN details_collect USING (fetch_seq)
), all_tags AS (
    SELECT * REPLACE (
        row_number() OVER (ORDER BY load_seq, record_seq, fetch_seq, tag_pos) AS load_seq
    ) FROM (
        SELECT 'genres' AS table_name, load_seq, genre_id AS id, description FROM genres
        UNION ALL SELECT 'categories', load_seq, category_id, description FROM categories
        UNION ALL BY NAME FROM tag_csv_rows
        UNION ALL BY NAME SELECT *, tag_id AS id FROM collected_tags
    )
), all_links AS (
    SELECT 'app_genres' AS table_name, appid, genre_id AS tag_id FROM app_genres
    UNION ALL SELECT 'app_categories', appid, category_id FROM app_categories
    UNION ALL SELECT table_name, id, tag_id FROM tag_csv_rows
    UNION ALL SELECT 'app_' || table_name, appid, tag_id FROM collected_tags
)
SELECT * FROM (
    WITH app_details AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY load_seq, record_seq, fetch_seq) AS load_seq)
        FROM all_details
    ), app_reviews AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY load_seq, record_seq, fetch_seq) AS load_seq)
        FROM all_reviews
    ), app_players AS (
        SELECT * REPLACE (
            row_number() OVER (ORDER BY load_seq, record_seq, fetch_seq, row_pos) AS load_seq
        ) FROM all_players
    ), genres AS (
        SELECT load_seq, id AS genre_id, description FROM all_tags WHERE table_name = 'genres'
    ), categories AS (
        SELECT load_seq, id AS category_id, description FROM all_tags
        WHERE table_name = 'categories'
    ), app_genres AS (
        SELECT appid, tag_id AS genre_id FROM all_links WHERE table_name = 'app_genres'
    ), app_categories AS (
        SELECT appid, tag_id AS category_id FROM all_links WHERE table_name = 'app_categories'
    )
    SELECT * FROM (
-- embeds: app_inventory
    )
)
