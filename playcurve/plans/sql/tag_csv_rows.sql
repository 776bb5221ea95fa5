-- The rows of the two link files and the two dimension files.
-- uses: checked_records
SELECT table_name, record_seq, fields[1]::BIGINT AS id, fields[2] AS description,
    if(table_name LIKE 'app%', TRY_CAST(fields[2] AS BIGINT), NULL) AS tag_id
FROM checked_records
WHERE table_name IN ('app_genres', 'app_categories', 'genres', 'categories') AND loadable
