-- Each app's price tier.
-- uses: latest_details
SELECT appid, is_free, price_usd, price_bucket FROM latest_details
