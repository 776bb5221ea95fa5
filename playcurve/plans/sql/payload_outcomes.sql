-- The outcome of each per-app payload, and why it is not loaded.
-- uses: json_payloads, loaded_details, app_reviews_extract, player_table_bodies, labelled_page_rows
SELECT fetch_seq, source, appid,
    CASE WHEN reason IS NULL THEN 'loaded'
        WHEN reason IN ('no_success', 'no_history') THEN 'skipped' ELSE 'failed' END AS outcome,
    reason
FROM (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN source = 'players' THEN CASE
            WHEN fetch_seq NOT IN (SELECT fetch_seq FROM player_table_bodies) THEN 'no_table'
            WHEN fetch_seq NOT IN (SELECT fetch_seq FROM labelled_page_rows) THEN 'no_history'
            WHEN fetch_seq IN (SELECT fetch_seq FROM labelled_page_rows WHERE month IS NULL)
                THEN 'unreadable_month' END
        WHEN fetch_seq IN (SELECT fetch_seq FROM json_payloads WHERE document IS NULL)
            THEN 'malformed_json'
        WHEN fetch_seq NOT IN (
            SELECT fetch_seq FROM loaded_details UNION ALL SELECT fetch_seq FROM app_reviews_extract
        ) THEN 'no_success'
    END AS reason
    FROM raw_payloads
    WHERE source IN ('details', 'reviews', 'players') AND appid IS NOT NULL
)
