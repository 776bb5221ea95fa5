-- Correlation of review ratio and peak players, by value and by rank.
-- uses: review_peak_points
WITH points AS (
    SELECT unnest([price_bucket, 'All Games']) AS series, review_ratio AS x,
        lifetime_peak_players AS y
    FROM review_peak_points
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY series ORDER BY x)
            + (count(*) OVER (PARTITION BY series, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY series ORDER BY y)
            + (count(*) OVER (PARTITION BY series, y) - 1) / 2 AS y_rank
    FROM points
)
SELECT series, count(*) AS games, nullif(corr(x, y), 'nan') AS pearson,
    nullif(corr(x_rank, y_rank), 'nan') AS spearman
FROM ranked GROUP BY series
