-- The age of each fact, from the interval between release and month.
-- uses: player_metrics_load, latest_details
SELECT appid, month, release_date,
    datesub('month', release_date, month)::INT AS months_since_release
FROM player_metrics_load JOIN latest_details USING (appid)
WHERE release_date IS NOT NULL
