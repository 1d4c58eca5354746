-- Previous return day's count and refunds with 7- and 30-row sums, per sale date.
WITH d AS (
  SELECT return_date AS sale_date, count(*) AS n, coalesce(sum(CAST(refund_amount AS DECIMAL(18,2))), 0) AS refund
  FROM return_lines GROUP BY return_date),
l AS (
  SELECT sale_date, CAST(lag(n) OVER (ORDER BY sale_date) AS DOUBLE) AS n1,
         CAST(lag(refund) OVER (ORDER BY sale_date) AS DOUBLE) AS f1
  FROM d),
r AS (
  SELECT sale_date, n1, f1, sum(n1) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         sum(n1) OVER (ORDER BY sale_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
         sum(f1) OVER (ORDER BY sale_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS f30
  FROM l)
SELECT t.sale_date, coalesce(n1, 0.0) AS ret_count_lag1, coalesce(f1, 0.0) AS ret_refund_lag1,
       coalesce(n7, 0.0) AS ret_count_roll7, coalesce(n30, 0.0) AS ret_count_roll30,
       coalesce(f30, 0.0) AS ret_refund_roll30
FROM (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL) t LEFT JOIN r ON r.sale_date = t.sale_date
