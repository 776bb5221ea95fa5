-- Each app's share of positive reviews.
-- uses: app_combined_details
SELECT appid, total_positive, total_reviews,
    CASE WHEN total_reviews <> 0 THEN total_positive / total_reviews END AS review_ratio
FROM app_combined_details
