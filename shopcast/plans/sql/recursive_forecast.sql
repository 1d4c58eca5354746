-- Seven-row-mean recursive forecast from 2023-01-01 to 2024-07-01, forecasts fed back as history.
WITH RECURSIVE hist AS (
  SELECT revenue, cogs, row_number() OVER (ORDER BY sale_date DESC) AS back
  FROM daily_totals WHERE sale_date < DATE '2023-01-01'),
seed AS (
  SELECT list(revenue ORDER BY back DESC) AS rv, list(cogs ORDER BY back DESC) AS cv FROM hist WHERE back <= 7),
f(step, rv, cv) AS (
  SELECT 0, rv, cv FROM seed
  UNION ALL
  SELECT step + 1,
         list_append(rv[2:], list_avg(rv)),
         list_append(cv[2:], list_avg(cv))
  FROM f WHERE step < 548)
SELECT CAST(DATE '2023-01-01' + (step - 1) * INTERVAL 1 DAY AS DATE) AS sale_date, rv[7] AS revenue, cv[7] AS cogs
FROM f WHERE step >= 1
