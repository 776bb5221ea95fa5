-- Each row label with its month and its number of rows.
-- uses: labelled_page_rows
SELECT cells[1] AS label, month, count(*) AS page_rows FROM labelled_page_rows GROUP BY ALL
