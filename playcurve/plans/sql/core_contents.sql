-- One row per row of core, with its table and, where it has one, its app.
-- uses: latest_details, player_metrics_load, tag_dimensions, core_tag_tables_load
SELECT 'app_combined_details' AS table_name, appid FROM latest_details
UNION ALL SELECT 'player_metrics', appid FROM player_metrics_load
UNION ALL SELECT if(tag_type = 'genre', 'genres', 'categories'), NULL FROM tag_dimensions
UNION ALL SELECT 'app_' || tag_type, appid FROM core_tag_tables_load
