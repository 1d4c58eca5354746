-- Holdout MAE, RMSE and R-squared of the previous-row predictor.
WITH b AS (
  SELECT sale_date, revenue, cogs, lag(revenue) OVER (ORDER BY sale_date) AS r1,
         lag(cogs) OVER (ORDER BY sale_date) AS c1
  FROM daily_totals),
h AS (
  SELECT 'revenue' AS target, revenue AS a, r1 AS p FROM b WHERE sale_date BETWEEN DATE '2021-07-01' AND DATE '2022-12-31'
  UNION ALL
  SELECT 'cogs', cogs, c1 FROM b WHERE sale_date BETWEEN DATE '2021-07-01' AND DATE '2022-12-31'),
m AS (SELECT target, avg(a) AS mean_a FROM h GROUP BY target)
SELECT h.target, avg(abs(a - p)) AS mae, sqrt(avg((a - p) * (a - p))) AS rmse,
       1 - sum((a - p) * (a - p)) / sum((a - m.mean_a) * (a - m.mean_a)) AS r2
FROM h JOIN m ON m.target = h.target GROUP BY h.target
