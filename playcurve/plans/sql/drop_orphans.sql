-- Staged player rows of apps that have details.
SELECT * FROM app_players SEMI JOIN app_details USING (appid)
