-- Each order once: rows equal in order_id are copies.
SELECT DISTINCT * FROM shop_orders
