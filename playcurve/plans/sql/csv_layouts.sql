-- The header of each staging file, and a letter for the type of each field:
-- long, int, text, boolean, double, and peak, which is an int that may end in .0.
FROM (VALUES
    ('app_details', 'lttbbtiitt',
        'appid,name,type,is_free,coming_soon,release_date,price,recommendations,'
            || 'developers,publishers'),
    ('app_reviews', 'liiiii',
        'appid,num_reviews,review_score,total_positive,total_negative,total_reviews'),
    ('app_players', 'ltdddp', 'appid,month,avg_players,gain,percent_gain,peak_players'),
    ('app_genres', 'll', 'appid,genre_id'),
    ('app_categories', 'll', 'appid,category_id'),
    ('genres', 'lt', 'genre_id,description'),
    ('categories', 'lt', 'category_id,description')
) AS layouts (table_name, kinds, header)
