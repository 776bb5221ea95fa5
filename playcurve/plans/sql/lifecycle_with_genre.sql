-- Facts by months since release, once per genre.
-- uses: aged_facts, genre_links
SELECT appid, genre, months_since_release, avg_players FROM aged_facts NATURAL JOIN genre_links
