-- Each run's apps under their last name.
-- uses: catalog_app_rows
SELECT run_month, appid, last(name ORDER BY fetch_seq, entry_pos) AS name
FROM catalog_app_rows GROUP BY ALL
