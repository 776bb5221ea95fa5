-- Page rows of five or more cells, with the month that their label stands for, if any.
-- uses: html_table_rows
SELECT html_table_rows.*, CASE
    WHEN lower(cells[1]) = 'last 30 days' THEN
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m')
    WHEN regexp_full_match(cells[1], '[A-Za-z]+[\s\pZ]+[0-9]{4}') AND cells[1] NOT LIKE '%0000' THEN
        right(cells[1], 4) || strftime(try_strptime(regexp_extract(cells[1], '\w+'), '%B'), '-%m')
    END AS month
FROM html_table_rows JOIN raw_payloads USING (fetch_seq)
WHERE len(cells) >= 5
