-- Each distinct release text with its number of rows and its date.
-- uses: normalize_release_date
SELECT release_text, count(*) AS staged_rows, release_date FROM normalize_release_date GROUP BY ALL
