-- Rows of each reference without a value, and with one that the target table lacks.
SELECT 'shop_orders' AS table_name, 'shopper_id' AS column_name, 'shoppers' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.shopper_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.shopper_id IS NULL) AND NOT EXISTS (SELECT 1 FROM shoppers g WHERE g.shopper_id = r.shopper_id)) AS unmatched_rows
FROM shop_orders r
UNION ALL
SELECT 'shop_orders' AS table_name, 'zip' AS column_name, 'zip_regions' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.zip IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.zip IS NULL) AND NOT EXISTS (SELECT 1 FROM zip_regions g WHERE g.zip = r.zip)) AS unmatched_rows
FROM shop_orders r
UNION ALL
SELECT 'shoppers' AS table_name, 'zip' AS column_name, 'zip_regions' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.zip IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.zip IS NULL) AND NOT EXISTS (SELECT 1 FROM zip_regions g WHERE g.zip = r.zip)) AS unmatched_rows
FROM shoppers r
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 'shop_orders' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.order_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.order_id IS NULL) AND NOT EXISTS (SELECT 1 FROM shop_orders g WHERE g.order_id = r.order_id)) AS unmatched_rows
FROM order_lines r
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, 'shop_orders' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.order_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.order_id IS NULL) AND NOT EXISTS (SELECT 1 FROM shop_orders g WHERE g.order_id = r.order_id)) AS unmatched_rows
FROM shipments r
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, 'products' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.product_id IS NULL) AND NOT EXISTS (SELECT 1 FROM products g WHERE g.product_id = r.product_id)) AS unmatched_rows
FROM order_lines r
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'product_id' AS column_name, 'products' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.product_id IS NULL) AND NOT EXISTS (SELECT 1 FROM products g WHERE g.product_id = r.product_id)) AS unmatched_rows
FROM stock_snapshots r
UNION ALL
SELECT 'order_lines' AS table_name, 'promo_id' AS column_name, 'promos' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.promo_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.promo_id IS NULL) AND NOT EXISTS (SELECT 1 FROM promos g WHERE g.promo_id = r.promo_id)) AS unmatched_rows
FROM order_lines r
UNION ALL
SELECT 'order_lines' AS table_name, 'promo_id_2' AS column_name, 'promos' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.promo_id_2 IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.promo_id_2 IS NULL) AND NOT EXISTS (SELECT 1 FROM promos g WHERE g.promo_id = r.promo_id_2)) AS unmatched_rows
FROM order_lines r
UNION ALL
SELECT 'return_lines' AS table_name, 'order_id,product_id' AS column_name, 'order_lines' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.order_id IS NULL OR r.product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.order_id IS NULL OR r.product_id IS NULL) AND NOT EXISTS (SELECT 1 FROM order_lines g WHERE g.order_id = r.order_id AND g.product_id = r.product_id)) AS unmatched_rows
FROM return_lines r
UNION ALL
SELECT 'product_reviews' AS table_name, 'order_id,product_id' AS column_name, 'order_lines' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.order_id IS NULL OR r.product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.order_id IS NULL OR r.product_id IS NULL) AND NOT EXISTS (SELECT 1 FROM order_lines g WHERE g.order_id = r.order_id AND g.product_id = r.product_id)) AS unmatched_rows
FROM product_reviews r
UNION ALL
SELECT 'product_reviews' AS table_name, 'shopper_id' AS column_name, 'shoppers' AS target_table, count(*) AS row_count,
       count(*) FILTER (WHERE r.shopper_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE NOT (r.shopper_id IS NULL) AND NOT EXISTS (SELECT 1 FROM shoppers g WHERE g.shopper_id = r.shopper_id)) AS unmatched_rows
FROM product_reviews r
