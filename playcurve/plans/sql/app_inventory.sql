-- Each core app with the run of its details, its numbers of links, and its history.
-- uses: app_combined_details, core_tag_tables_load, game_lifecycle
SELECT apps.*, details_run, coalesce(genre_links, 0) AS genre_links,
    coalesce(category_links, 0) AS category_links, coalesce(months_tracked, 0) AS months_tracked,
    lifetime_avg_players, last_month
FROM app_combined_details apps
JOIN (
    SELECT appid, max_by(run_month, load_seq) AS details_run FROM app_details GROUP BY appid
) USING (appid)
LEFT JOIN (
    SELECT appid, count(*) FILTER (tag_type = 'genre') AS genre_links,
        count(*) FILTER (tag_type = 'category') AS category_links
    FROM core_tag_tables_load GROUP BY appid
) USING (appid)
LEFT JOIN game_lifecycle USING (appid)
