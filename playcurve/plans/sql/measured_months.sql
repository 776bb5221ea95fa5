-- Facts from month 1 on whose player count is finite.
-- uses: aged_facts
SELECT appid, price_bucket, model, months_since_release AS age, avg_players AS players
FROM aged_facts WHERE months_since_release >= 1 AND isfinite(avg_players)
