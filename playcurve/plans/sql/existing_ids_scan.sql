-- The ids of the dimension files.
-- uses: leading_ids
SELECT 'genre' AS tag_type, id AS tag_id FROM leading_ids WHERE file_name = 'genres.csv'
UNION SELECT 'category', id FROM leading_ids WHERE file_name = 'categories.csv'
