-- Counts and effective rates of the promotions active on each sale date.
WITH t AS (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL),
p AS (SELECT *, CASE WHEN promo_type = 'percentage' THEN discount_value / 100.0 ELSE discount_value / CASE WHEN min_order_value IS NULL THEN NULL WHEN min_order_value < 1 THEN 1.0 ELSE min_order_value END END AS rate FROM promos),
a AS (
  SELECT t.sale_date, count(*) AS n, max(rate) AS mx, coalesce(sum(rate), 0.0) AS sm,
         max(CASE WHEN stackable_flag = 1 THEN 1 ELSE 0 END) AS st, min(min_order_value) AS mo,
         count(DISTINCT promo_channel) AS ch,
         max(CASE WHEN promo_type = 'percentage' THEN 1 ELSE 0 END) AS hp,
         max(CASE WHEN promo_type = 'fixed' THEN 1 ELSE 0 END) AS hf
  FROM t JOIN p ON p.start_date <= t.sale_date AND t.sale_date <= p.end_date
  GROUP BY t.sale_date)
SELECT t.sale_date,
       CAST(coalesce(a.n, 0) AS INTEGER) AS promo_n_active,
       CASE WHEN a.n IS NULL THEN 0.0 ELSE a.mx END AS promo_max_eff_rate,
       CASE WHEN a.n IS NULL THEN 0.0 ELSE a.sm END AS promo_sum_eff_rate,
       CAST(coalesce(a.st, 0) AS INTEGER) AS promo_any_stackable,
       CASE WHEN a.n IS NULL THEN 0.0 ELSE a.mo END AS promo_min_order_val,
       CAST(coalesce(a.ch, 0) AS INTEGER) AS promo_channel_count,
       CAST(coalesce(a.hp, 0) AS INTEGER) AS promo_has_percentage,
       CAST(coalesce(a.hf, 0) AS INTEGER) AS promo_has_fixed
FROM t LEFT JOIN a ON a.sale_date = t.sale_date
