-- The number of rows of every published table and view.
-- uses: build_core
-- uses: game_metrics, game_lifecycle, game_profile, genre_profile, category_profile
-- uses: pricing_profile, scatter_review_peak, lifecycle, lifecycle_with_genre
-- uses: lifecycle_with_price, lifecycle_with_model, lifecycle_36m, lifecycle_price_36m
-- uses: lifecycle_model_36m, overall_lifecycle_curve, genre_lifecycle_curve
-- uses: price_lifecycle_curve, model_lifecycle_curve, lifecycle_chart, lifecycle_price_chart
-- uses: lifecycle_model_chart
SELECT 'core' AS layer, table_name AS object_name, core_rows AS row_count FROM build_core
UNION ALL SELECT 'staging', 'app_details', count(*) FROM app_details
UNION ALL SELECT 'staging', 'app_reviews', count(*) FROM app_reviews
UNION ALL SELECT 'staging', 'app_players', count(*) FROM app_players
UNION ALL SELECT 'staging', 'app_genres', count(*) FROM app_genres
UNION ALL SELECT 'staging', 'app_categories', count(*) FROM app_categories
UNION ALL SELECT 'staging', 'genres', count(*) FROM genres
UNION ALL SELECT 'staging', 'categories', count(*) FROM categories
UNION ALL SELECT 'analytics', 'game_metrics', count(*) FROM game_metrics
UNION ALL SELECT 'analytics', 'game_lifecycle', count(*) FROM game_lifecycle
UNION ALL SELECT 'analytics', 'game_profile', count(*) FROM game_profile
UNION ALL SELECT 'analytics', 'genre_profile', count(*) FROM genre_profile
UNION ALL SELECT 'analytics', 'category_profile', count(*) FROM category_profile
UNION ALL SELECT 'analytics', 'pricing_profile', count(*) FROM pricing_profile
UNION ALL SELECT 'analytics', 'scatter_review_peak', count(*) FROM scatter_review_peak
UNION ALL SELECT 'analytics', 'lifecycle', count(*) FROM lifecycle
UNION ALL SELECT 'analytics', 'lifecycle_with_genre', count(*) FROM lifecycle_with_genre
UNION ALL SELECT 'analytics', 'lifecycle_with_price', count(*) FROM lifecycle_with_price
UNION ALL SELECT 'analytics', 'lifecycle_with_model', count(*) FROM lifecycle_with_model
UNION ALL SELECT 'analytics', 'lifecycle_36m', count(*) FROM lifecycle_36m
UNION ALL SELECT 'analytics', 'lifecycle_price_36m', count(*) FROM lifecycle_price_36m
UNION ALL SELECT 'analytics', 'lifecycle_model_36m', count(*) FROM lifecycle_model_36m
UNION ALL SELECT 'analytics', 'overall_lifecycle_curve', count(*) FROM overall_lifecycle_curve
UNION ALL SELECT 'analytics', 'genre_lifecycle_curve', count(*) FROM genre_lifecycle_curve
UNION ALL SELECT 'analytics', 'price_lifecycle_curve', count(*) FROM price_lifecycle_curve
UNION ALL SELECT 'analytics', 'model_lifecycle_curve', count(*) FROM model_lifecycle_curve
UNION ALL SELECT 'analytics', 'lifecycle_chart', count(*) FROM lifecycle_chart
UNION ALL SELECT 'analytics', 'lifecycle_price_chart', count(*) FROM lifecycle_price_chart
UNION ALL SELECT 'analytics', 'lifecycle_model_chart', count(*) FROM lifecycle_model_chart
