-- Apps by the tables that they occur in.
SELECT EXISTS (FROM game_list t WHERE t.appid = seen.appid) AS listed,
    EXISTS (FROM app_details t WHERE t.appid = seen.appid) AS has_details,
    EXISTS (FROM app_reviews t WHERE t.appid = seen.appid) AS has_reviews,
    EXISTS (FROM app_players t WHERE t.appid = seen.appid) AS has_players,
    count(*) AS apps
FROM (
    SELECT appid FROM game_list UNION SELECT appid FROM app_details
    UNION SELECT appid FROM app_reviews UNION SELECT appid FROM app_players
) AS seen
WHERE appid IS NOT NULL
GROUP BY 1, 2, 3, 4
