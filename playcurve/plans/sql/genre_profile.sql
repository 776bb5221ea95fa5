-- Game profiles once per genre.
-- uses: game_profile, genre_links
SELECT * FROM game_profile NATURAL JOIN genre_links
