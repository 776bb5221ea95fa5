-- The staged details as CSV returns them: empty text becomes null.
SELECT appid, nullif(name, '') AS name, nullif(type, '') AS type, is_free, coming_soon,
    nullif(release_date, '') AS release_date, price, recommendations,
    nullif(developers, '') AS developers, nullif(publishers, '') AS publishers
FROM app_details
