-- The first description of each genre and category id.
SELECT tag_type, tag_id, description
FROM (
    SELECT 'genre' AS tag_type, load_seq, genre_id AS tag_id, description FROM genres
    UNION ALL SELECT 'category', load_seq, category_id, description FROM categories
)
WHERE tag_id IS NOT NULL
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY tag_type, tag_id)
