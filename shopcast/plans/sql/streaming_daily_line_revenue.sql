-- Net line revenue and joined line count per order date, each order counted once.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_date IS NOT NULL)
SELECT o.order_date,
       CAST(sum(l.quantity * CAST(l.unit_price AS DECIMAL(18,2)) - CAST(l.discount_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS net_revenue,
       count(*) AS lines
FROM order_lines l JOIN o ON o.order_id = l.order_id
GROUP BY o.order_date
