-- The catalogue entries that have an id.
-- uses: json_payloads
SELECT run_month, fetch_seq, entry_pos, (entry ->> 'appid')::BIGINT AS appid,
    coalesce(entry ->> 'name', '') AS name
FROM (
    SELECT run_month, fetch_seq, json_extract(document, '$.response.apps[*]') AS entries,
        unnest(entries) AS entry, unnest(range(len(entries)))::INT AS entry_pos
    FROM json_payloads WHERE source = 'catalog'
)
WHERE appid IS NOT NULL
