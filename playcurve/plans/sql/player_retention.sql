-- The overall curve from month 0, where a game may have two facts.
-- uses: aged_facts
WITH per_game AS (
    SELECT months_since_release, appid, sum(avg_players) AS players, count(avg_players) AS facts
    FROM aged_facts WHERE months_since_release >= 0 AND months_since_release <= 36 GROUP BY ALL
)
SELECT months_since_release, sum(players) / sum(facts) AS avg_players, count(*) AS games_sampled
FROM per_game GROUP BY ALL HAVING games_sampled > 25 ORDER BY ALL
