-- Games with a known review ratio and peak, with their tier.
-- uses: pricing_profile
SELECT appid, name, price_bucket, review_ratio, lifetime_peak_players
FROM pricing_profile WHERE review_ratio + lifetime_peak_players IS NOT NULL
