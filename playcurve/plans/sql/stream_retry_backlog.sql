-- The apps whose payloads all failed and that no ledger lists.
-- uses: payload_outcomes
SELECT source, run_month, appid, count(*) AS attempts, min(fetched_at) AS first_failed_at,
    max(fetched_at) AS last_failed_at, last(http_status ORDER BY fetch_seq) AS last_status
FROM (SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM raw_payloads)
JOIN payload_outcomes USING (fetch_seq, source, appid)
ANTI JOIN processed_ids USING (source, run_month, appid)
GROUP BY source, run_month, appid HAVING bool_and(outcome = 'failed')
