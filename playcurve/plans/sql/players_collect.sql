-- The monthly rows of each app that a run finished as loaded.
-- uses: taken_payloads, player_history_extract
SELECT run_month, appid, fetch_seq, h.* EXCLUDE (appid, fetch_seq)
FROM taken_payloads NATURAL JOIN player_history_extract h
WHERE outcome = 'loaded'
