-- Staged rows and the documented rules that they break.
SELECT 'app_details' AS table_name, load_seq, 'not_a_game' AS rule_name, appid
FROM app_details WHERE coalesce(type, '') <> 'game'
UNION ALL SELECT 'app_reviews', load_seq, 'score_range', appid
FROM app_reviews WHERE review_score < 1 OR review_score > 10
UNION ALL SELECT 'app_reviews', load_seq, 'review_sum', appid
FROM app_reviews WHERE total_positive::BIGINT + total_negative <> total_reviews
UNION ALL SELECT 'app_players', load_seq, 'month_format', appid
FROM app_players
WHERE NOT regexp_full_match(coalesce(month, ''), '[0-9]{4}-[0-9]{2}')
    OR month[:4] = '0000' OR month[6:] NOT BETWEEN '01' AND '12'
