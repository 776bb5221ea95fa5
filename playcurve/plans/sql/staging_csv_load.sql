-- Loaded and rejected records per staging table.
-- uses: csv_layouts, checked_records
SELECT table_name, count(*) FILTER (loadable) AS loaded_rows,
    count(*) FILTER (NOT loadable) AS rejected_rows,
    count(DISTINCT TRY_CAST(fields[1] AS BIGINT)) FILTER (loadable) AS distinct_ids,
    coalesce(sum(len(fields) - list_count(fields)) FILTER (loadable), 0)::BIGINT AS null_fields
FROM csv_layouts LEFT JOIN checked_records USING (table_name)
GROUP BY table_name
