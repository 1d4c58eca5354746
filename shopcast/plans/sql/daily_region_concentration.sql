-- Regional concentration of reviewers per review date.
WITH zr AS (SELECT zip, min(region) AS region FROM zip_regions GROUP BY zip),
rv AS (
  SELECT r.review_date, coalesce(zr.region, 'Unknown') AS region
  FROM product_reviews r LEFT JOIN shoppers s ON s.shopper_id = r.shopper_id LEFT JOIN zr ON zr.zip = s.zip),
c AS (SELECT review_date, region, count(*) AS n FROM rv GROUP BY review_date, region),
d AS (
  SELECT review_date, CAST(sum(n * n) AS DOUBLE) / (sum(n) * sum(n)) AS hhi,
         CAST(max(n) AS DOUBLE) / sum(n) AS top_share, count(*) AS n_regions,
         CAST(sum(CASE WHEN region IN ('Ho Chi Minh City', 'Hanoi', 'HCM', 'Hà Nội', 'TP.HCM') THEN n ELSE 0 END) AS DOUBLE) / sum(n) AS top_city_share
  FROM c GROUP BY review_date)
SELECT review_date, hhi, top_share, n_regions, top_city_share FROM d
