-- Facts by months since release.
-- uses: aged_facts
SELECT appid, months_since_release, avg_players FROM aged_facts
