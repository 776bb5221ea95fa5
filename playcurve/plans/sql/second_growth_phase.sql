-- When each game first halved its launch audience, and when it regained it.
-- uses: measured_months
WITH slumps AS (
    SELECT appid, model, players AS launch_players, (
        SELECT min(m.age) FROM measured_months m
        WHERE m.appid = launch.appid AND m.age <= 36 AND m.players <= launch.players / 2
    ) AS slump_month
    FROM measured_months launch WHERE age = 1 AND players > 0
)
SELECT *, (
    SELECT min(age) FROM measured_months m
    WHERE m.appid = slumps.appid AND age > slump_month AND age <= 36 AND players >= launch_players
) AS recovery_month
FROM slumps
