-- Rows and apps of three staging tables and two core tables.
-- uses: valid_player_rows
SELECT 'staging.app_details' AS table_name, count(*) AS row_count,
    count(DISTINCT appid) AS distinct_apps
FROM app_details
UNION ALL SELECT 'staging.app_reviews', count(*), count(DISTINCT appid) FROM app_reviews
UNION ALL SELECT 'staging.app_players', count(*), count(DISTINCT appid) FROM app_players
UNION ALL SELECT 'core.player_metrics', count(*), count(DISTINCT appid) FROM valid_player_rows
UNION ALL
SELECT 'core.app_combined_details', count(DISTINCT appid), count(DISTINCT appid) FROM app_details
