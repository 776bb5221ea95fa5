-- The typed monthly rows of the readable pages.
-- uses: monthly_rows_extract, clean_numeric
WITH numbers AS (SELECT DISTINCT text, value FROM clean_numeric)
SELECT fetch_seq, appid, row_pos, month,
    (SELECT value FROM numbers WHERE text = shown.avg_players) AS avg_players,
    (SELECT value FROM numbers WHERE text = shown.gain) AS gain,
    (SELECT value FROM numbers WHERE text = shown.percent_gain) AS percent_gain,
    (
        SELECT TRY_CAST(value AS INT) FROM numbers
        WHERE text = shown.peak_players AND value = floor(value)
    ) AS peak_players
FROM monthly_rows_extract shown
