-- Staged player rows that no later row of the same app and month text replaces.
SELECT * FROM app_players
QUALIFY appid IS NULL OR month IS NULL OR load_seq = max(load_seq) OVER (PARTITION BY appid, month)
