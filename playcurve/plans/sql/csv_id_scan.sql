-- How often each id occurs in the app list and the dimension files.
-- uses: leading_ids
SELECT file_name, id, count(*) AS occurrences
FROM leading_ids WHERE file_name IN ('game_list.csv', 'genres.csv', 'categories.csv') GROUP BY ALL
