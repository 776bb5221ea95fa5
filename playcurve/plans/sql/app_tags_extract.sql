-- The usable genres and categories of each successful details payload.
-- uses: loaded_details
WITH tag_lists AS (
    SELECT *, 'genre' AS tag_type, json_extract(data, '$.genres[*]') AS tags FROM loaded_details
    UNION ALL SELECT *, 'category', json_extract(data, '$.categories[*]') FROM loaded_details
)
SELECT fetch_seq, appid, tag_type, tag_pos, TRY_CAST(tag ->> 'id' AS BIGINT) AS tag_id,
    tag ->> 'description' AS description
FROM (SELECT *, unnest(tags) AS tag, unnest(range(len(tags)))::INT AS tag_pos FROM tag_lists)
WHERE regexp_full_match(tag ->> 'id', '[+-]?[0-9]+') AND tag_id <> 0 AND description <> ''
