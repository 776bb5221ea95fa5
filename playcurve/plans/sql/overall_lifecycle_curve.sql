-- The curve of all games.
-- uses: curve_points
SELECT * EXCLUDE (chart, series) FROM curve_points WHERE chart = 'overall'
