-- The typed rows of the details file.
-- uses: checked_records
SELECT record_seq, fields[1]::BIGINT AS appid, fields[2] AS name, fields[3] AS type,
    fields[4]::BOOLEAN AS is_free, fields[5]::BOOLEAN AS coming_soon, fields[6] AS release_date,
    fields[7]::INT AS price, fields[8]::INT AS recommendations, fields[9] AS developers,
    fields[10] AS publishers
FROM checked_records WHERE table_name = 'app_details' AND loadable
