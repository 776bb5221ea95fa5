-- What the CSV run adds to each staging table, and how many keys it brings or changes.
-- uses: staging_csv_load, details_csv_import, reviews_csv_rows, players_csv_import, tag_csv_rows
WITH all_rows AS (
    SELECT 'app_details' AS table_name, load_seq, record_seq, appid AS id, '' AS part,
        to_json((name, type, is_free, coming_soon, release_date, price, recommendations,
            developers, publishers))::VARCHAR AS content
    FROM (FROM app_details UNION ALL BY NAME FROM details_csv_import)
    UNION ALL SELECT 'app_reviews', load_seq, record_seq, appid, '',
        [num_reviews, review_score, total_positive, total_negative, total_reviews]::VARCHAR
    FROM (FROM app_reviews UNION ALL BY NAME FROM reviews_csv_rows)
    UNION ALL SELECT 'app_players', load_seq, record_seq, appid,
        if(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND month > '0001', month, NULL),
        [avg_players + 0, gain + 0, percent_gain + 0, peak_players]::VARCHAR
    FROM (FROM app_players UNION ALL BY NAME FROM players_csv_import)
    UNION ALL SELECT 'app_genres', NULL, NULL, appid, genre_id::VARCHAR, '' FROM app_genres
    UNION ALL SELECT 'app_categories', NULL, NULL, appid, category_id::VARCHAR, ''
    FROM app_categories
    UNION ALL SELECT 'genres', NULL, NULL, genre_id, '', '' FROM genres
    UNION ALL SELECT 'categories', NULL, NULL, category_id, '', '' FROM categories
    UNION ALL SELECT table_name, NULL, record_seq, id,
        if(table_name LIKE 'app%', tag_id::VARCHAR, ''), ''
    FROM tag_csv_rows
), per_key AS (
    SELECT table_name, count(*) - count(record_seq) AS earlier,
        id IS NOT NULL AND part IS NOT NULL AS valid,
        max_by(content, load_seq) <> max_by(content, record_seq) AS changed
    FROM all_rows GROUP BY table_name, id, part
)
SELECT table_name, coalesce(sum(earlier), 0)::BIGINT AS rows_before, loaded_rows AS appended_rows,
    rejected_rows, rows_before + loaded_rows AS rows_after,
    count(*) FILTER (valid AND earlier = 0) AS new_keys,
    count(*) FILTER (valid AND changed) AS changed_keys
FROM staging_csv_load LEFT JOIN per_key USING (table_name)
GROUP BY table_name, loaded_rows, rejected_rows
