-- Each studio's group, named by the least studio that reaches it through no lesser one.
-- uses: studio_credits
WITH RECURSIVE partners AS (
    SELECT DISTINCT a.studio, b.studio AS partner
    FROM studio_credits a JOIN studio_credits b USING (appid)
), reached (origin, studio) AS (
    SELECT studio, studio FROM partners GROUP BY studio HAVING min(partner) = studio
    UNION
    SELECT origin, partner FROM reached JOIN partners USING (studio) WHERE partner > origin
), members AS (
    SELECT studio, min(origin) AS group_name FROM reached GROUP BY studio
)
SELECT studio, group_name, group_studios, group_apps
FROM members JOIN (
    SELECT group_name, count(DISTINCT studio) AS group_studios, count(DISTINCT appid) AS group_apps
    FROM members JOIN studio_credits USING (studio) GROUP BY group_name
) USING (group_name)
