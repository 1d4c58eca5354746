WITH parcels AS (
  SELECT order_id, min(ship_date) AS ship_date FROM shipments GROUP BY order_id),
latest AS (
  SELECT max(day) AS day FROM (SELECT order_date AS day FROM shop_orders UNION ALL SELECT ship_date FROM shipments))
SELECT DISTINCT o.order_id, o.shopper_id, o.order_date, p.ship_date
FROM shop_orders o LEFT JOIN parcels p ON p.order_id = o.order_id
WHERE o.order_status <> 'cancelled' AND o.order_date + 2 < (SELECT day FROM latest)
  AND (p.ship_date IS NULL OR p.ship_date > o.order_date + 2)
