-- The details of each app that a run finished as loaded.
-- uses: taken_payloads, app_details_extract, app_genres_extract, app_categories_extract
SELECT run_month, appid, fetch_seq, d.* EXCLUDE (appid, fetch_seq),
    (SELECT count(*) FROM app_genres_extract t WHERE t.fetch_seq = d.fetch_seq) AS genre_links,
    (SELECT count(*) FROM app_categories_extract t WHERE t.fetch_seq = d.fetch_seq)
        AS category_links
FROM taken_payloads NATURAL JOIN app_details_extract d
WHERE outcome = 'loaded'
