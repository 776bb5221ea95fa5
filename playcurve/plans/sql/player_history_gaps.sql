-- The stretches of months between two facts of an app that are not neighbours.
-- uses: player_metrics_load
SELECT appid, (month + INTERVAL 1 MONTH)::DATE AS gap_start,
    (next_month - INTERVAL 1 MONTH)::DATE AS gap_end,
    (datediff('month', month, next_month) - 1)::INT AS missing_months
FROM (
    SELECT *, lead(month) OVER (PARTITION BY appid ORDER BY month) AS next_month
    FROM player_metrics_load
)
WHERE missing_months > 0
