-- Payloads by what became of them, and the rows they staged, per source and run.
-- uses: taken_payloads, monthly_rows_extract
SELECT source, run_month,
    count(*) FILTER (outcome = 'ignored') AS ignored,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'failed') AS failed,
    sum(if(outcome = 'loaded', coalesce(page_rows, 1), 0))::BIGINT AS staged_rows
FROM taken_payloads
LEFT JOIN (
    SELECT fetch_seq, count(*) AS page_rows FROM monthly_rows_extract GROUP BY ALL
) USING (fetch_seq)
GROUP BY ALL
