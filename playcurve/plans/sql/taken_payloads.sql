-- The payloads of listed apps; those whose app was already finished count as ignored.
-- uses: payload_outcomes
SELECT run_month, fetch_seq, source, appid, if(
    fetch_seq > min(fetch_seq) FILTER (outcome <> 'failed')
            OVER (PARTITION BY source, run_month, appid)
        OR EXISTS (
            FROM processed_ids p
            WHERE (p.source, p.run_month) = (r.source, r.run_month) AND p.appid = r.appid
        ),
    'ignored', outcome
) AS outcome
FROM raw_payloads r JOIN payload_outcomes USING (fetch_seq, source, appid)
WHERE appid IN (SELECT appid FROM game_list)
