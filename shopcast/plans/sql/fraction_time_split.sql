-- The first floor(0.8 n) rows by date train, the rest validate.
WITH b AS (SELECT sale_date, row_number() OVER (ORDER BY sale_date) - 1 AS pos, count(*) OVER () AS n FROM daily_totals)
SELECT sale_date, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'validation' END AS role FROM b
