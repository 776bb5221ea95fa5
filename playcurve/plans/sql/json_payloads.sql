-- Payloads with their body as JSON, if the request succeeded and the body is an object.
SELECT *, CASE WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
    THEN body::JSON END AS document
FROM raw_payloads WHERE source <> 'players'
