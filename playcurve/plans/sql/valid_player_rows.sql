-- Staged player rows with an app and a real month, the month as a date.
SELECT * REPLACE (TRY_CAST(month || '-01' AS DATE) AS month)
FROM app_players
WHERE appid IS NOT NULL
    AND regexp_full_match(month, '[0-9]{4}-[0-9]{2}')
    AND month[:4] > '0000' AND month[6:] BETWEEN '01' AND '12'
