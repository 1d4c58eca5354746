-- Holiday, Tết countdown and halo flags per distinct sale date.
WITH d AS (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL),
tet(tet_date) AS (VALUES (DATE '2012-01-23'), (DATE '2013-02-10'), (DATE '2014-01-31'), (DATE '2015-02-19'), (DATE '2016-02-08'), (DATE '2017-01-28'), (DATE '2018-02-16'), (DATE '2019-02-05'), (DATE '2020-01-25'), (DATE '2021-02-12'), (DATE '2022-02-01'), (DATE '2023-01-22'), (DATE '2024-02-10')),
years AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS y FROM d),
win AS (
  SELECT CAST(unnest(generate_series(t.tet_date - INTERVAL 4 DAY, t.tet_date + INTERVAL 7 DAY, INTERVAL 1 DAY)) AS DATE) AS h
  FROM tet t JOIN years ON years.y = year(t.tet_date)),
fixed AS (
  SELECT make_date(y, 1, 1) AS h FROM years UNION ALL SELECT make_date(y, 4, 30) FROM years
  UNION ALL SELECT make_date(y, 5, 1) FROM years UNION ALL SELECT make_date(y, 9, 2) FROM years),
hol AS (SELECT DISTINCT h FROM (SELECT h FROM win UNION ALL SELECT h FROM fixed)),
c AS (
  SELECT d.sale_date,
         CASE WHEN d.sale_date IN (SELECT h FROM hol) THEN 1 ELSE 0 END AS is_holiday,
         date_diff('day', d.sale_date, (SELECT min(tet_date) FROM tet WHERE tet_date >= d.sale_date)) AS dt,
         CASE WHEN EXISTS (SELECT 1 FROM hol WHERE h BETWEEN d.sale_date + INTERVAL 1 DAY AND d.sale_date + INTERVAL 3 DAY) THEN 1 ELSE 0 END AS is_pre_holiday,
         CASE WHEN EXISTS (SELECT 1 FROM hol WHERE h BETWEEN d.sale_date - INTERVAL 3 DAY AND d.sale_date - INTERVAL 1 DAY) THEN 1 ELSE 0 END AS is_post_holiday
  FROM d),
e AS (SELECT *, CAST(CASE WHEN dt IS NULL OR dt > 364 THEN 365 ELSE dt END AS INTEGER) AS days_to_tet FROM c)
SELECT sale_date, is_holiday, days_to_tet,
       CASE WHEN days_to_tet BETWEEN 1 AND 21 THEN 1 ELSE 0 END AS is_pre_tet_rush,
       CASE WHEN days_to_tet = 0 THEN 1 ELSE 0 END AS is_tet_holiday,
       is_pre_holiday, is_post_holiday,
       greatest(is_holiday, is_pre_holiday, is_post_holiday) AS is_holiday_halo
FROM e
