-- One link per occurrence of a tag.
-- uses: app_tags_extract
SELECT tag_type, appid, tag_id FROM app_tags_extract
