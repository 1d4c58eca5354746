-- Lines, orders, discounts and revenue of each promotion, and its lines outside its dates.
WITH l AS (
  SELECT promo_id, order_id, quantity, unit_price, discount_amount FROM order_lines WHERE promo_id IS NOT NULL
  UNION ALL
  SELECT promo_id_2, order_id, quantity, unit_price, discount_amount FROM order_lines
  WHERE promo_id_2 IS NOT NULL AND promo_id_2 IS DISTINCT FROM promo_id),
o AS (SELECT order_id, any_value(order_date) AS order_date FROM shop_orders GROUP BY order_id)
SELECT p.promo_id, count(l.order_id) AS lines, count(DISTINCT l.order_id) AS orders,
       coalesce(sum(l.discount_amount::DECIMAL(18,2)), 0)::DECIMAL(38,2) AS discount,
       coalesce(sum(l.quantity * l.unit_price::DECIMAL(18,2) - l.discount_amount::DECIMAL(18,2)), 0)::DECIMAL(38,2) AS net_revenue,
       count(*) FILTER (WHERE o.order_date < p.start_date OR o.order_date > p.end_date) AS lines_off_dates
FROM promos p LEFT JOIN l ON l.promo_id = p.promo_id LEFT JOIN o ON o.order_id = l.order_id
GROUP BY p.promo_id
