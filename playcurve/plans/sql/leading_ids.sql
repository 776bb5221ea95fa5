-- The CSV records that begin with an integer, with that integer.
SELECT record_seq, file_name, TRY_CAST(regexp_extract(
    regexp_replace(split_part(record_text, ',', 1), '(?s)^"(.*)"$', '\1'),
    '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1
) AS BIGINT) AS id
FROM csv_records WHERE id IS NOT NULL
