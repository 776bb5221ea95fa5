-- The developers and publishers of each successful details payload, as joined text.
-- uses: loaded_details
SELECT fetch_seq, appid, joined[1] AS developers, joined[2] AS publishers
FROM (
    SELECT *, [
        nullif(list_aggregate([
            regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR item IN items
        ], 'string_agg', ';'), '')
        FOR items IN [data ->> '$.developers[*]', data ->> '$.publishers[*]']
    ] AS joined
    FROM loaded_details
)
