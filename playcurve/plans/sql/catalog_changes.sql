-- The differences between each run's app list and that of the run before.
-- uses: catalog_collect, catalog_pages
WITH steps AS (
    SELECT run_month, lag(run_month) OVER (ORDER BY run_month) AS previous_run
    FROM (SELECT DISTINCT run_month FROM catalog_collect)
    QUALIFY previous_run IS NOT NULL
), complete AS (
    SELECT run_month FROM catalog_pages GROUP BY run_month
    HAVING bool_and(usable) AND NOT last(have_more_results ORDER BY fetch_seq)
), earlier AS (
    SELECT steps.run_month, appid, name AS old_name
    FROM steps JOIN catalog_collect c ON c.run_month = previous_run
), later AS (
    SELECT run_month, appid, name AS new_name FROM steps JOIN catalog_collect USING (run_month)
)
SELECT run_month, appid,
    CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'renamed' END
        AS change,
    old_name, new_name,
    run_month IN (
        SELECT run_month FROM steps
        WHERE run_month IN (FROM complete) AND previous_run IN (FROM complete)
    ) AS walks_complete
FROM earlier FULL JOIN later USING (run_month, appid)
WHERE old_name IS DISTINCT FROM new_name
