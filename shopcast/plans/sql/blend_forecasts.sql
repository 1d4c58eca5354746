-- Log-space blend of the one-row-back and seven-rows-back predictors with inverse-error weights.
WITH b AS (
  SELECT sale_date, row_number() OVER (ORDER BY sale_date) AS rn, revenue, cogs,
         lag(revenue, 1) OVER (ORDER BY sale_date) AS r1, lag(revenue, 7) OVER (ORDER BY sale_date) AS r7,
         lag(cogs, 1) OVER (ORDER BY sale_date) AS c1, lag(cogs, 7) OVER (ORDER BY sale_date) AS c7
  FROM daily_totals),
p AS (
  SELECT sale_date, 'revenue' AS target, 'lag1' AS model, revenue AS a, r1 AS p FROM b WHERE rn >= 8
  UNION ALL SELECT sale_date, 'revenue', 'lag7', revenue, r7 FROM b WHERE rn >= 8
  UNION ALL SELECT sale_date, 'cogs', 'lag1', cogs, c1 FROM b WHERE rn >= 8
  UNION ALL SELECT sale_date, 'cogs', 'lag7', cogs, c7 FROM b WHERE rn >= 8),
s AS (
  SELECT target, model, sqrt(avg(power(ln(1 + greatest(a, 0)) - ln(1 + greatest(p, 0)), 2))) AS log_rmse
  FROM p GROUP BY target, model),
w AS (SELECT target, model, (1 / log_rmse) / sum(1 / log_rmse) OVER (PARTITION BY target) AS weight FROM s)
SELECT p.sale_date, p.target, exp(greatest(sum(w.weight * ln(1 + greatest(p.p, 0))), 0)) - 1 AS blended
FROM p JOIN w ON w.target = p.target AND w.model = p.model
GROUP BY p.sale_date, p.target
