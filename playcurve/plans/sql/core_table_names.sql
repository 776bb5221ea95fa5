-- The six tables of core.
SELECT unnest([
    'app_combined_details', 'player_metrics', 'genres', 'categories', 'app_genre', 'app_category'
]) AS table_name
