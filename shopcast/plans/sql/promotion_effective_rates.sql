-- Effective discount rate of each promotion.
SELECT promo_id, CAST(CASE WHEN promo_type = 'percentage' THEN discount_value / 100.0 ELSE discount_value / CASE WHEN min_order_value IS NULL THEN NULL WHEN min_order_value < 1 THEN 1.0 ELSE min_order_value END END AS DOUBLE) AS effective_rate FROM promos
