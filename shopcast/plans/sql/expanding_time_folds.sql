-- Rows of three expanding time folds: fold i tests t = n // 4 rows from n - (3 - i) * t.
WITH b AS (SELECT sale_date, row_number() OVER (ORDER BY sale_date) - 1 AS pos, count(*) OVER () AS n FROM daily_totals),
f AS (SELECT b.*, fold, n - (3 - fold) * (n // 4) AS ts, n // 4 AS t FROM b, (VALUES (0), (1), (2)) v(fold))
SELECT CAST(fold AS INTEGER) AS fold, sale_date, CASE WHEN pos < ts THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos < ts + t
