-- The points of the chart of review ratio against peak players.
-- uses: review_peak_points
SELECT * EXCLUDE (price_bucket) FROM review_peak_points
