-- The staging row of each successful details payload.
-- uses: loaded_details, join_names
SELECT fetch_seq, appid, nullif(data ->> 'name', '') AS name, nullif(data ->> 'type', '') AS type,
    (data ->> 'is_free')::BOOLEAN AS is_free,
    (data ->> '$.release_date.coming_soon')::BOOLEAN AS coming_soon,
    nullif(data ->> '$.release_date.date', '') AS release_date,
    (data ->> '$.price_overview.initial')::INT AS price,
    (data ->> '$.recommendations.total')::INT AS recommendations,
    developers, publishers
FROM loaded_details NATURAL JOIN join_names
