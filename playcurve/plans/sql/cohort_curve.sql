-- The curves by category and by release year.
-- uses: curve_points
SELECT chart AS segment_type, series AS segment, * EXCLUDE (chart, series)
FROM curve_points WHERE chart IN ('category', 'release_year')
