-- Previous review day's reviewer concentration, per sale date.
WITH zr AS (SELECT zip, min(region) AS region FROM zip_regions GROUP BY zip),
rv AS (
  SELECT r.review_date, coalesce(zr.region, 'Unknown') AS region
  FROM product_reviews r LEFT JOIN shoppers s ON s.shopper_id = r.shopper_id LEFT JOIN zr ON zr.zip = s.zip),
c AS (SELECT review_date, region, count(*) AS n FROM rv GROUP BY review_date, region),
d AS (
  SELECT review_date, CAST(sum(n * n) AS DOUBLE) / (sum(n) * sum(n)) AS hhi,
         CAST(max(n) AS DOUBLE) / sum(n) AS top_share, count(*) AS n_regions,
         CAST(sum(CASE WHEN region IN ('Ho Chi Minh City', 'Hanoi', 'HCM', 'Hà Nội', 'TP.HCM') THEN n ELSE 0 END) AS DOUBLE) / sum(n) AS top_city_share
  FROM c GROUP BY review_date),
l AS (
  SELECT review_date AS sale_date, lag(hhi) OVER w AS h1, lag(top_share) OVER w AS ts1,
         CAST(lag(n_regions) OVER w AS DOUBLE) AS nr1, lag(top_city_share) OVER w AS tc1,
         lag(CASE WHEN top_city_share > 0.6 THEN 1.0 ELSE 0.0 END) OVER w AS dom1
  FROM d WINDOW w AS (ORDER BY review_date)),
r AS (SELECT *, avg(h1) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS h7 FROM l)
SELECT t.sale_date, coalesce(h1, 0.5) AS geo_hhi_lag1, coalesce(h7, 0.5) AS geo_hhi_7d,
       coalesce(ts1, 0.5) AS geo_top_region_share_lag1, coalesce(nr1, 0.0) AS geo_n_active_regions_lag1,
       coalesce(tc1, 0.5) AS geo_top_city_share_lag1, coalesce(dom1, 0.0) AS geo_is_top_city_dominant_lag1
FROM (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL) t LEFT JOIN r ON r.sale_date = t.sale_date
