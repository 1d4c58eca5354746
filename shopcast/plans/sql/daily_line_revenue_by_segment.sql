-- Net line revenue, cost and line count per order date and product segment.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_date IS NOT NULL)
SELECT o.order_date, p.segment,
       CAST(sum(l.quantity * CAST(l.unit_price AS DECIMAL(18,2)) - CAST(l.discount_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS net_revenue,
       CAST(coalesce(sum(CASE WHEN p.cogs IS NOT NULL THEN l.quantity * CAST(p.cogs AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS cost,
       count(*) AS lines
FROM order_lines l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
GROUP BY o.order_date, p.segment
