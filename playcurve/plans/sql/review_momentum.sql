-- The reviews that each app gained since the last run that saw its totals.
WITH observations AS (
    SELECT * FROM app_reviews
    WHERE appid IS NOT NULL
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY appid, run_month)
        AND total_positive IS NOT NULL AND total_reviews IS NOT NULL
)
SELECT later.appid, later.run_month, earlier.run_month AS previous_run,
    later.total_positive / nullif(later.total_reviews, 0) AS review_ratio,
    later.total_reviews::BIGINT - earlier.total_reviews AS new_reviews,
    later.total_positive::BIGINT - earlier.total_positive AS new_positive,
    CASE WHEN new_reviews > 0 AND new_positive >= 0 AND new_positive <= new_reviews
        THEN new_positive / new_reviews END AS new_ratio
FROM observations later
ASOF JOIN observations earlier
    ON later.appid = earlier.appid AND later.run_month > earlier.run_month
