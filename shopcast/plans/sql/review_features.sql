-- Previous review day's rating level, volume and low-rating rate, smoothed over 7 review days.
WITH d AS (
  SELECT review_date AS sale_date, avg(rating) AS a, count(rating) AS n,
         CAST(count(CASE WHEN rating <= 2 THEN 1 END) AS DOUBLE) / greatest(count(rating), 1) AS low
  FROM product_reviews GROUP BY review_date),
l AS (
  SELECT sale_date, lag(a) OVER (ORDER BY sale_date) AS a1, CAST(lag(n) OVER (ORDER BY sale_date) AS DOUBLE) AS n1,
         lag(low) OVER (ORDER BY sale_date) AS low1
  FROM d),
r AS (
  SELECT sale_date, a1, n1, avg(a1) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a7, sum(n1) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7, avg(low1) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS low7
  FROM l)
SELECT t.sale_date,
       coalesce(r.a1, (SELECT avg(rating) FROM product_reviews)) AS rev_avg_rating_lag1,
       coalesce(r.n1, 0.0) AS rev_count_lag1,
       coalesce(r.a7, (SELECT avg(rating) FROM product_reviews)) AS rev_avg_rating_7d,
       coalesce(r.n7, 0.0) AS rev_count_roll7,
       coalesce(r.low7, 0.0) AS rev_low_rating_rate7d
FROM (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL) t LEFT JOIN r ON r.sale_date = t.sale_date
