-- The number of apps with staged player rows.
-- uses: row_count_audit
SELECT distinct_apps AS tracked_apps FROM row_count_audit WHERE table_name = 'staging.app_players'
