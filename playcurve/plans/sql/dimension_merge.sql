-- The known tags, and the new ones under their first description.
-- uses: tag_dimensions, app_tags_extract
SELECT *, false AS is_new FROM tag_dimensions
UNION ALL
SELECT tag_type, tag_id, first(description ORDER BY fetch_seq, tag_pos), true
FROM app_tags_extract ANTI JOIN tag_dimensions USING (tag_type, tag_id)
GROUP BY tag_type, tag_id
