-- The curves of free and of paid games.
-- uses: curve_points
SELECT * EXCLUDE (chart) FROM curve_points WHERE chart = 'model'
