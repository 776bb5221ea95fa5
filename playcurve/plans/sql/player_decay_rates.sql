-- The exponential curve that best fits each game's first year.
-- uses: measured_months
SELECT appid, price_bucket, count(*) AS months_used,
    exp(regr_slope(ln(players), age)) AS monthly_retention,
    exp(regr_intercept(ln(players), age)) * monthly_retention AS fitted_launch_players
FROM measured_months WHERE age <= 12 AND players > 0
GROUP BY appid, price_bucket HAVING months_used >= 3
