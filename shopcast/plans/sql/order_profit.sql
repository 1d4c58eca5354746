-- Revenue, cost of goods, refunds, shipping fees and profit of each order.
WITH o AS (
  SELECT order_id, any_value(order_date) AS order_date, any_value(order_status) AS order_status
  FROM shop_orders GROUP BY order_id),
l AS (
  SELECT l.order_id, sum(l.quantity * l.unit_price::DECIMAL(18,2) - l.discount_amount::DECIMAL(18,2)) AS net_revenue,
         sum(l.quantity * p.cogs::DECIMAL(18,2)) AS cost, count(*) FILTER (WHERE p.cogs IS NULL) AS lines_without_cost
  FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id GROUP BY l.order_id),
r AS (SELECT order_id, sum(refund_amount::DECIMAL(18,2)) AS refunds FROM return_lines GROUP BY order_id),
s AS (SELECT order_id, sum(shipping_fee::DECIMAL(18,2)) AS shipping_fees FROM shipments GROUP BY order_id)
SELECT o.order_id, o.order_date, o.order_status, coalesce(l.net_revenue, 0) AS net_revenue, coalesce(l.cost, 0) AS cost,
       coalesce(l.lines_without_cost, 0) AS lines_without_cost, coalesce(r.refunds, 0) AS refunds,
       coalesce(s.shipping_fees, 0) AS shipping_fees,
       coalesce(l.net_revenue, 0) - coalesce(l.cost, 0) - coalesce(r.refunds, 0) AS profit
FROM o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id
