-- Each tag with the number of links that block its deletion.
-- uses: tag_dimensions, core_tag_tables_load
SELECT tag_type, tag_id, d.description, count(appid) AS linked_apps, count(appid) > 0 AS blocked
FROM tag_dimensions d LEFT JOIN core_tag_tables_load USING (tag_type, tag_id)
GROUP BY ALL
