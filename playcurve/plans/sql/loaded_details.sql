-- The data object of each successful details payload.
-- uses: json_payloads
SELECT fetch_seq, appid, json_extract(entry, '$.data') AS data
FROM (
    SELECT *, json_extract(document, '$."' || appid || '"') AS entry
    FROM json_payloads WHERE source = 'details'
)
WHERE (entry ->> 'success') = 'true'
