-- Row count, date range, and mean and sample standard deviation of both targets.
SELECT count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
       avg(revenue) AS mean_revenue, stddev_samp(revenue) AS std_revenue,
       avg(cogs) AS mean_cogs, stddev_samp(cogs) AS std_cogs
FROM daily_totals
