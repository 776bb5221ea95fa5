-- The typed rows of the player file.
-- uses: checked_records
SELECT record_seq, fields[1]::BIGINT AS appid, fields[2] AS month, fields[3]::DOUBLE AS avg_players,
    fields[4]::DOUBLE AS gain, fields[5]::DOUBLE AS percent_gain, fields[6]::INT AS peak_players
FROM checked_records WHERE table_name = 'app_players' AND loadable
