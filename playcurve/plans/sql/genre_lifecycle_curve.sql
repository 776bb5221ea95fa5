-- The curve of each genre description.
-- uses: curve_points
SELECT series AS genre, * EXCLUDE (chart, series) FROM curve_points WHERE chart = 'genre'
