-- The ledgers after every app with a good payload has been marked.
-- uses: ledger_scan, payload_outcomes
SELECT source, run_month, appid, bool_and(is_new) AS newly_marked
FROM (
    SELECT *, false AS is_new FROM ledger_scan
    UNION ALL
    SELECT source, run_month, appid, true
    FROM raw_payloads JOIN payload_outcomes USING (fetch_seq, source, appid)
    WHERE outcome <> 'failed'
)
GROUP BY ALL
