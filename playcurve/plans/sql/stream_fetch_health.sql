-- Requests and their failures per source and UTC hour.
SELECT source, date_trunc('hour', make_timestamp(epoch_us(fetched_at)))::TIMESTAMP AS window_start,
    count(*) AS requests, count(*) - count(http_status) AS no_response,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400) - throttled AS http_errors
FROM raw_payloads GROUP BY source, window_start
