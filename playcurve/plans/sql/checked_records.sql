-- The data records of the staging files with their fields, and whether they can be loaded.
-- uses: csv_layouts
WITH cut AS (
    SELECT *, regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces
    FROM csv_records JOIN csv_layouts ON file_name = table_name || '.csv'
    WHERE record_text NOT IN ('', header)
), unquoted AS (
    SELECT *, [
        nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces
    ] AS fields
    FROM cut
)
SELECT table_name, record_seq, fields,
    array_to_string(pieces, ',') = record_text AND len(fields) = len(kinds) AND list_bool_and([
        fields[i] IS NULL OR CASE kinds[i]
            WHEN 't' THEN true
            WHEN 'b' THEN lower(fields[i]) IN ('true', 'false')
            WHEN 'd' THEN regexp_full_match(
                fields[i], '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf)')
            ELSE regexp_full_match(fields[i], '[+-]?[0-9]+' || if(kinds[i] = 'p', '(\.0)?', ''))
                AND if(kinds[i] = 'l', TRY_CAST(fields[i] AS BIGINT), TRY_CAST(fields[i] AS INT))
                    IS NOT NULL
        END FOR i IN generate_series(1, len(kinds))
    ]) AS loadable
FROM unquoted
