-- The review totals of each app that a run finished as loaded.
-- uses: taken_payloads, app_reviews_extract
SELECT run_month, appid, fetch_seq, r.* EXCLUDE (appid, fetch_seq)
FROM taken_payloads NATURAL JOIN app_reviews_extract r
WHERE outcome = 'loaded'
