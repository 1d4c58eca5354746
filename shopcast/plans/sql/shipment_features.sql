-- Previous ship day's delivery time, spread, fee and parcel count, gaps carried forward.
WITH s AS (SELECT ship_date, shipping_fee, CASE WHEN delivery_date IS NULL THEN NULL WHEN date_diff('day', ship_date, delivery_date) < 0 THEN 0 ELSE date_diff('day', ship_date, delivery_date) END AS dd FROM shipments),
d AS (
  SELECT ship_date AS sale_date, CAST(avg(dd) AS DOUBLE) AS m, coalesce(stddev_samp(dd), 0.0) AS sd,
         avg(shipping_fee) AS fee, count(*) AS n
  FROM s GROUP BY ship_date),
l AS (
  SELECT sale_date, lag(m) OVER (ORDER BY sale_date) AS m1, lag(sd) OVER (ORDER BY sale_date) AS sd1,
         lag(fee) OVER (ORDER BY sale_date) AS fee1, CAST(lag(n) OVER (ORDER BY sale_date) AS DOUBLE) AS n1
  FROM d),
r AS (SELECT sale_date, m1, avg(m1) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7, avg(sd1) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sd7, fee1, n1 FROM l),
j AS (SELECT t.sale_date, r.m1, r.m7, r.sd7, r.fee1, r.n1 FROM (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL) t LEFT JOIN r ON r.sale_date = t.sale_date)
SELECT sale_date,
       coalesce(last_value(m1 IGNORE NULLS) OVER f, 3.0) AS ship_avg_delivery_days_lag1,
       coalesce(last_value(m7 IGNORE NULLS) OVER f, 3.0) AS ship_avg_delivery_days_7d,
       coalesce(last_value(sd7 IGNORE NULLS) OVER f, 3.0) AS ship_delivery_std_7d,
       coalesce(fee1, 0.0) AS ship_avg_fee_lag1,
       coalesce(n1, 0.0) AS ship_count_lag1
FROM j
WINDOW f AS (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
