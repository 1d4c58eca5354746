-- Calendar, Fourier and trend columns per distinct sale date.
WITH d AS (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL),
p AS (
  SELECT sale_date,
         CAST(isodow(sale_date) - 1 AS INTEGER) AS day_of_week,
         CAST(dayofmonth(sale_date) AS INTEGER) AS day_of_month,
         CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year,
         CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year,
         CAST(month(sale_date) AS INTEGER) AS month,
         CAST(quarter(sale_date) AS INTEGER) AS quarter,
         CAST(year(sale_date) AS INTEGER) AS year
  FROM d)
SELECT sale_date, day_of_week, day_of_month, day_of_year, week_of_year, month, quarter, year,
       CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN day_of_month = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN sale_date = last_day(sale_date) THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN sale_date = last_day(sale_date) AND month IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS is_quarter_end,
       CASE WHEN day_of_month >= 25 OR day_of_month <= 5 THEN 1 ELSE 0 END AS is_payday_window,
       CASE WHEN month = day_of_month THEN 1 ELSE 0 END AS is_double_date,
       sin(2 * pi() * 1 * day_of_year / 365.25) AS sin_year_1,
       cos(2 * pi() * 1 * day_of_year / 365.25) AS cos_year_1,
       sin(2 * pi() * 2 * day_of_year / 365.25) AS sin_year_2,
       cos(2 * pi() * 2 * day_of_year / 365.25) AS cos_year_2,
       sin(2 * pi() * 3 * day_of_year / 365.25) AS sin_year_3,
       cos(2 * pi() * 3 * day_of_year / 365.25) AS cos_year_3,
       sin(2 * pi() * 1 * day_of_week / 7.0) AS sin_week_1,
       cos(2 * pi() * 1 * day_of_week / 7.0) AS cos_week_1,
       sin(2 * pi() * 2 * day_of_week / 7.0) AS sin_week_2,
       cos(2 * pi() * 2 * day_of_week / 7.0) AS cos_week_2,
       CAST(date_diff('day', DATE '2012-07-04', sale_date) AS INTEGER) AS trend_days,
       CAST(date_diff('day', DATE '2012-07-04', sale_date) AS DOUBLE) * CAST(date_diff('day', DATE '2012-07-04', sale_date) AS DOUBLE) AS trend_days_sq
FROM p
