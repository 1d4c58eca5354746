-- Pairs of products that orders contain together, and how much more often than by chance.
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS orders FROM i GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines)
         / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
