-- Size and cursor of each catalogue page.
-- uses: json_payloads
SELECT fetch_seq, run_month, document IS NOT NULL AS usable,
    if(usable, len(entries)::INT, NULL) AS app_entries,
    if(usable, len([e FOR e IN entries IF (e ->> 'appid') IS NOT NULL])::INT, NULL)
        AS entries_with_id,
    if(usable, (document ->> '$.response.have_more_results') IS NOT DISTINCT FROM 'true', NULL)
        AS have_more_results,
    (document ->> '$.response.last_appid')::BIGINT AS last_appid
FROM (SELECT *, json_extract(document, '$.response.apps[*]') AS entries FROM json_payloads)
WHERE source = 'catalog'
