-- The curve of each price tier.
-- uses: curve_points
SELECT * EXCLUDE (chart) FROM curve_points WHERE chart = 'price'
