-- The last details row of each app, cleaned and labelled.
-- uses: normalize_release_date, cents_to_dollars
SELECT d.* EXCLUDE (release_date), n.release_date, c.price_usd,
    if(is_free, 'Free', 'Paid') AS model,
    if(is_free, 'Free', ['High-End', 'Premium', 'Mid-Tier', 'Budget'][
        1 + len([ceiling FOR ceiling IN [1000, 3000, 6000] IF d.price < ceiling])
    ]) AS price_bucket
FROM app_details d
JOIN normalize_release_date n USING (load_seq)
JOIN cents_to_dollars c USING (load_seq)
WHERE load_seq IN (SELECT max(load_seq) FROM app_details WHERE appid IS NOT NULL GROUP BY appid)
