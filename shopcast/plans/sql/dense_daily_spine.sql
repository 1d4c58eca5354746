-- Every calendar day between the first and last daily total, with that day's values.
WITH d AS (
  SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM daily_totals)
SELECT d.sale_date, t.revenue, t.cogs, CASE WHEN t.sale_date IS NULL THEN 0 ELSE 1 END AS is_filled
FROM d LEFT JOIN daily_totals t ON t.sale_date = d.sale_date
