-- Each number text on the readable pages with its count and its value.
-- uses: monthly_rows_extract
SELECT measure, text, count(*) AS cells,
    CASE WHEN regexp_full_match(bare, '(?i)-?(([0-9]+\.?[0-9]*|\.[0-9]+)(e-?[0-9]+)?|inf(inity)?)')
        THEN TRY_CAST(bare AS DOUBLE) END AS value
FROM (
    SELECT *, regexp_replace(text, '[,+%]', '', 'g') AS bare
    FROM monthly_rows_extract
    UNPIVOT (text FOR measure IN (avg_players, gain, percent_gain, peak_players))
)
GROUP BY ALL
