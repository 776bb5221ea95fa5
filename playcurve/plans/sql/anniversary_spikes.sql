-- Each month's players against those of its two neighbours, per price tier.
-- uses: measured_months
SELECT m.price_bucket, m.age AS months_since_release, count(*) AS games_sampled,
    mean(m.players) AS avg_players, mean(earlier.players + later.players) / 2 AS neighbour_players,
    avg_players / nullif(neighbour_players, 0) AS lift
FROM measured_months m
JOIN measured_months earlier ON earlier.appid = m.appid AND earlier.age = m.age - 1
JOIN measured_months later ON later.appid = m.appid AND later.age = m.age + 1
WHERE m.age <= 36
GROUP BY m.price_bucket, m.age HAVING games_sampled >= 10
