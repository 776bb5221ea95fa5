-- The distinct links between known apps and known tags.
-- uses: tag_dimensions
SELECT tag_type, appid, tag_id, description
FROM (
    SELECT 'genre' AS tag_type, appid, genre_id AS tag_id FROM app_genres
    UNION SELECT 'category', appid, category_id FROM app_categories
)
JOIN tag_dimensions USING (tag_type, tag_id)
WHERE appid IN (SELECT appid FROM app_details)
