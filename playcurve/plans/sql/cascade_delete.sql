-- The size of each core table before and after unlisted apps are deleted.
-- uses: core_table_names, core_contents
SELECT t.table_name, count(c.table_name) AS rows_before,
    count(c.appid) - count(listed.appid) AS rows_deleted,
    rows_before - rows_deleted AS rows_after
FROM core_table_names t
LEFT JOIN core_contents c ON c.table_name = t.table_name
LEFT JOIN (SELECT DISTINCT appid FROM game_list) listed ON listed.appid = c.appid
GROUP BY t.table_name
