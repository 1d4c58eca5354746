-- Lags, rolling statistics, exponential means and yearly ratios of revenue and cogs.
-- Exponential means are computed by an exact recursion over the ordered rows.
WITH RECURSIVE b AS (
  SELECT row_number() OVER (ORDER BY sale_date) AS rn, sale_date,
         CAST(revenue AS DOUBLE) AS r, CAST(cogs AS DOUBLE) AS c, ln(1 + revenue) AS lr, ln(1 + cogs) AS lc
  FROM daily_totals),
e(rn, r7, r30, lr30, c7, c30, lc30) AS (
  SELECT rn, r, r, lr, c, c, lc FROM b WHERE rn = 1
  UNION ALL
  SELECT b.rn,
         0.75 * e.r7 + 0.25 * b.r, 0.935483870967742 * e.r30 + 0.06451612903225806 * b.r, 0.935483870967742 * e.lr30 + 0.06451612903225806 * b.lr,
         0.75 * e.c7 + 0.25 * b.c, 0.935483870967742 * e.c30 + 0.06451612903225806 * b.c, 0.935483870967742 * e.lc30 + 0.06451612903225806 * b.lc
  FROM e JOIN b ON b.rn = e.rn + 1)
SELECT b.sale_date,
       lag(r, 1) OVER w AS revenue_lag1,
       lag(r, 7) OVER w AS revenue_lag7,
       lag(r, 14) OVER w AS revenue_lag14,
       lag(r, 28) OVER w AS revenue_lag28,
       lag(r, 30) OVER w AS revenue_lag30,
       lag(r, 91) OVER w AS revenue_lag91,
       lag(r, 365) OVER w AS revenue_lag365,
       lag(lr, 1) OVER w AS log_revenue_lag1,
       lag(lr, 7) OVER w AS log_revenue_lag7,
       lag(lr, 28) OVER w AS log_revenue_lag28,
       lag(lr, 91) OVER w AS log_revenue_lag91,
       lag(lr, 365) OVER w AS log_revenue_lag365,
       lag(lr, 1) OVER w - lag(lr, 366) OVER w AS revenue_yoy_log_diff,
       avg(r) OVER (ORDER BY b.rn ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_roll_mean_7,
       coalesce(stddev_samp(r) OVER (ORDER BY b.rn ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS revenue_roll_std_7,
       avg(lr) OVER (ORDER BY b.rn ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS log_revenue_roll_mean_7,
       avg(r) OVER (ORDER BY b.rn ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS revenue_roll_mean_14,
       coalesce(stddev_samp(r) OVER (ORDER BY b.rn ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0.0) AS revenue_roll_std_14,
       avg(lr) OVER (ORDER BY b.rn ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS log_revenue_roll_mean_14,
       avg(r) OVER (ORDER BY b.rn ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_roll_mean_30,
       coalesce(stddev_samp(r) OVER (ORDER BY b.rn ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0.0) AS revenue_roll_std_30,
       avg(lr) OVER (ORDER BY b.rn ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS log_revenue_roll_mean_30,
       avg(r) OVER (ORDER BY b.rn ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) AS revenue_roll_mean_91,
       coalesce(stddev_samp(r) OVER (ORDER BY b.rn ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING), 0.0) AS revenue_roll_std_91,
       avg(lr) OVER (ORDER BY b.rn ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) AS log_revenue_roll_mean_91,
       p.r7 AS revenue_ewm7,
       p.r30 AS revenue_ewm30,
       p.lr30 AS log_revenue_ewm30,
       lag(r, 1) OVER w / (lag(r, 366) OVER w + 1e-9) AS revenue_yoy_ratio,
       lag(c, 1) OVER w AS cogs_lag1,
       lag(c, 7) OVER w AS cogs_lag7,
       lag(c, 14) OVER w AS cogs_lag14,
       lag(c, 28) OVER w AS cogs_lag28,
       lag(c, 30) OVER w AS cogs_lag30,
       lag(c, 91) OVER w AS cogs_lag91,
       lag(c, 365) OVER w AS cogs_lag365,
       lag(lc, 1) OVER w AS log_cogs_lag1,
       lag(lc, 7) OVER w AS log_cogs_lag7,
       lag(lc, 28) OVER w AS log_cogs_lag28,
       lag(lc, 91) OVER w AS log_cogs_lag91,
       lag(lc, 365) OVER w AS log_cogs_lag365,
       lag(lc, 1) OVER w - lag(lc, 366) OVER w AS cogs_yoy_log_diff,
       avg(c) OVER (ORDER BY b.rn ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS cogs_roll_mean_7,
       coalesce(stddev_samp(c) OVER (ORDER BY b.rn ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS cogs_roll_std_7,
       avg(lc) OVER (ORDER BY b.rn ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS log_cogs_roll_mean_7,
       avg(c) OVER (ORDER BY b.rn ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS cogs_roll_mean_14,
       coalesce(stddev_samp(c) OVER (ORDER BY b.rn ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0.0) AS cogs_roll_std_14,
       avg(lc) OVER (ORDER BY b.rn ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS log_cogs_roll_mean_14,
       avg(c) OVER (ORDER BY b.rn ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS cogs_roll_mean_30,
       coalesce(stddev_samp(c) OVER (ORDER BY b.rn ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0.0) AS cogs_roll_std_30,
       avg(lc) OVER (ORDER BY b.rn ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS log_cogs_roll_mean_30,
       avg(c) OVER (ORDER BY b.rn ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) AS cogs_roll_mean_91,
       coalesce(stddev_samp(c) OVER (ORDER BY b.rn ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING), 0.0) AS cogs_roll_std_91,
       avg(lc) OVER (ORDER BY b.rn ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) AS log_cogs_roll_mean_91,
       p.c7 AS cogs_ewm7,
       p.c30 AS cogs_ewm30,
       p.lc30 AS log_cogs_ewm30,
       lag(c, 1) OVER w / (lag(c, 366) OVER w + 1e-9) AS cogs_yoy_ratio,
       lag(c, 1) OVER w / (lag(r, 1) OVER w + 1e-9) AS margin_ratio_lag1
FROM b LEFT JOIN e p ON p.rn = b.rn - 1
WINDOW w AS (ORDER BY b.rn)
