-- Holiday dates of the years present among the sale dates.
WITH d AS (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL),
tet(tet_date) AS (VALUES (DATE '2012-01-23'), (DATE '2013-02-10'), (DATE '2014-01-31'), (DATE '2015-02-19'), (DATE '2016-02-08'), (DATE '2017-01-28'), (DATE '2018-02-16'), (DATE '2019-02-05'), (DATE '2020-01-25'), (DATE '2021-02-12'), (DATE '2022-02-01'), (DATE '2023-01-22'), (DATE '2024-02-10')),
years AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS y FROM d),
win AS (
  SELECT CAST(unnest(generate_series(t.tet_date - INTERVAL 4 DAY, t.tet_date + INTERVAL 7 DAY, INTERVAL 1 DAY)) AS DATE) AS h
  FROM tet t JOIN years ON years.y = year(t.tet_date)),
fixed AS (
  SELECT make_date(y, 1, 1) AS h FROM years UNION ALL SELECT make_date(y, 4, 30) FROM years
  UNION ALL SELECT make_date(y, 5, 1) FROM years UNION ALL SELECT make_date(y, 9, 2) FROM years),
hol AS (SELECT DISTINCT h FROM (SELECT h FROM win UNION ALL SELECT h FROM fixed))
SELECT h AS holiday_date, CASE WHEN h IN (SELECT h FROM win) THEN 1 ELSE 0 END AS is_tet_window
FROM hol
