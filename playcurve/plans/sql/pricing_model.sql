-- Whether each app is free or paid.
-- uses: latest_details
SELECT appid, is_free, model FROM latest_details
