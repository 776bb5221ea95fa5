-- The usable genres of each successful details payload.
-- uses: app_tags_extract
SELECT fetch_seq, appid, tag_pos, tag_id AS genre_id, description
FROM app_tags_extract WHERE tag_type = 'genre'
