-- The finished ids per source and run.
SELECT DISTINCT source, run_month, appid FROM processed_ids WHERE appid IS NOT NULL
