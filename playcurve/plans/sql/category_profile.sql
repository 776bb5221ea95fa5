-- Game profiles once per category.
-- uses: game_profile, category_links
SELECT * FROM game_profile NATURAL JOIN category_links
