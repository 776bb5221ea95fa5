-- Once all rows have arrived, the running totals are the batch totals.
-- uses: platform_monthly_activity
FROM platform_monthly_activity
