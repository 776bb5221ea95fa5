-- The genre curves and the overall curve.
-- uses: curve_points
SELECT * EXCLUDE (chart, games_sampled) FROM curve_points WHERE chart IN ('genre', 'overall')
