-- The versions of each app's name, price and release status.
WITH observations AS (
    SELECT *, to_json((name, is_free, coming_soon, release_date, price))::TEXT AS content
    FROM app_details
    WHERE appid IS NOT NULL
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY appid, run_month)
), changes AS (
    SELECT * FROM observations
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY appid ORDER BY run_month)
)
SELECT appid, run_month AS valid_from,
    lead(run_month) OVER (PARTITION BY appid ORDER BY run_month) AS valid_to,
    name, is_free, coming_soon, release_date, price
FROM changes
