-- Each app's last details beside its last review totals.
-- uses: latest_details
SELECT appid, name, is_free, coming_soon, release_date, price_usd, recommendations,
    review_score, total_positive, total_negative, total_reviews, developers, publishers
FROM latest_details
LEFT JOIN (
    SELECT * FROM app_reviews QUALIFY load_seq = max(load_seq) OVER (PARTITION BY appid)
) USING (appid)
