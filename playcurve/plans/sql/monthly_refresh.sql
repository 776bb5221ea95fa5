-- The four charts as they are once the collected rows follow all staged rows.
-- uses: details_collect, players_collect, app_genres_extract
WITH collected_genres AS (
    SELECT * FROM app_genres_extract SEMI JOIN details_collect USING (fetch_seq)
), all_details AS (
    FROM app_details UNION ALL BY NAME FROM details_collect
), all_players AS (
    FROM app_players UNION ALL BY NAME FROM players_collect
), all_genres AS (
    FROM genres UNION ALL BY NAME FROM collected_genres
), all_links AS (
    FROM app_genres UNION ALL BY NAME FROM collected_genres
)
SELECT * FROM (
    WITH app_details AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY load_seq NULLS LAST, fetch_seq) AS load_seq)
        FROM all_details
    ), app_players AS (
        SELECT * REPLACE (
            row_number() OVER (ORDER BY load_seq NULLS LAST, fetch_seq, row_pos) AS load_seq
        ) FROM all_players
    ), genres AS (
        SELECT * REPLACE (
            row_number() OVER (ORDER BY load_seq NULLS LAST, fetch_seq, tag_pos) AS load_seq
        ) FROM all_genres
    ), app_genres AS (FROM all_links)
    SELECT * FROM (
-- embeds: curve_points
    )
)
WHERE chart IN ('overall', 'genre', 'price', 'model')
