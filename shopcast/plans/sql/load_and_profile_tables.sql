-- Row count, column count and null count of every column of the twelve shop tables.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(order_id) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'shopper_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(shopper_id) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(order_date) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'zip' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(zip) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(order_status) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'payment_method' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(payment_method) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'device_type' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(device_type) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'installments' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(installments) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'payment_value' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(payment_value) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(updated_at) AS null_count FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(order_id) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(product_id) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(quantity) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(unit_price) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount_amount' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(discount_amount) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'promo_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(promo_id) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'promo_id_2' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(promo_id_2) AS null_count FROM order_lines
UNION ALL
SELECT 'shoppers' AS table_name, 'shopper_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(shopper_id) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'zip' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(zip) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'city' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(city) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'age_group' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(age_group) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'gender' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(gender) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'signup_date' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(signup_date) AS null_count FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'acquisition_channel' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(acquisition_channel) AS null_count FROM shoppers
UNION ALL
SELECT 'return_lines' AS table_name, 'return_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(return_id) AS null_count FROM return_lines
UNION ALL
SELECT 'return_lines' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(order_id) AS null_count FROM return_lines
UNION ALL
SELECT 'return_lines' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(product_id) AS null_count FROM return_lines
UNION ALL
SELECT 'return_lines' AS table_name, 'return_date' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(return_date) AS null_count FROM return_lines
UNION ALL
SELECT 'return_lines' AS table_name, 'return_reason' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(return_reason) AS null_count FROM return_lines
UNION ALL
SELECT 'return_lines' AS table_name, 'return_quantity' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(return_quantity) AS null_count FROM return_lines
UNION ALL
SELECT 'return_lines' AS table_name, 'refund_amount' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(refund_amount) AS null_count FROM return_lines
UNION ALL
SELECT 'product_reviews' AS table_name, 'review_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(review_id) AS null_count FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(order_id) AS null_count FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(product_id) AS null_count FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name, 'shopper_id' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(shopper_id) AS null_count FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name, 'review_date' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(review_date) AS null_count FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name, 'rating' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(rating) AS null_count FROM product_reviews
UNION ALL
SELECT 'product_reviews' AS table_name, 'review_title' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(review_title) AS null_count FROM product_reviews
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) - count(order_id) AS null_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'ship_date' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) - count(ship_date) AS null_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_date' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) - count(delivery_date) AS null_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipping_fee' AS column_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count, count(*) - count(shipping_fee) AS null_count FROM shipments
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(product_id) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(product_name) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(category) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'segment' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(segment) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'size' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(size) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'color' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(color) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(price) AS null_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'cogs' AS column_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count, count(*) - count(cogs) AS null_count FROM products
UNION ALL
SELECT 'zip_regions' AS table_name, 'zip' AS column_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count, count(*) - count(zip) AS null_count FROM zip_regions
UNION ALL
SELECT 'zip_regions' AS table_name, 'district' AS column_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count, count(*) - count(district) AS null_count FROM zip_regions
UNION ALL
SELECT 'zip_regions' AS table_name, 'region' AS column_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count, count(*) - count(region) AS null_count FROM zip_regions
UNION ALL
SELECT 'promos' AS table_name, 'promo_id' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(promo_id) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'promo_name' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(promo_name) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'promo_type' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(promo_type) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'discount_value' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(discount_value) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'start_date' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(start_date) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'end_date' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(end_date) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'applicable_category' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(applicable_category) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'promo_channel' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(promo_channel) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'stackable_flag' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(stackable_flag) AS null_count FROM promos
UNION ALL
SELECT 'promos' AS table_name, 'min_order_value' AS column_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count, count(*) - count(min_order_value) AS null_count FROM promos
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'snapshot_date' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(snapshot_date) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'product_id' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(product_id) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'stock_on_hand' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(stock_on_hand) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'units_received' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(units_received) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'units_sold' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(units_sold) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'stockout_days' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(stockout_days) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'fill_rate' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(fill_rate) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'days_of_supply' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(days_of_supply) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'sell_through_rate' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(sell_through_rate) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'stockout_flag' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(stockout_flag) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'overstock_flag' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(overstock_flag) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'reorder_flag' AS column_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count, count(*) - count(reorder_flag) AS null_count FROM stock_snapshots
UNION ALL
SELECT 'site_traffic' AS table_name, 'traffic_date' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(traffic_date) AS null_count FROM site_traffic
UNION ALL
SELECT 'site_traffic' AS table_name, 'traffic_source' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(traffic_source) AS null_count FROM site_traffic
UNION ALL
SELECT 'site_traffic' AS table_name, 'sessions' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(sessions) AS null_count FROM site_traffic
UNION ALL
SELECT 'site_traffic' AS table_name, 'unique_visitors' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(unique_visitors) AS null_count FROM site_traffic
UNION ALL
SELECT 'site_traffic' AS table_name, 'page_views' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(page_views) AS null_count FROM site_traffic
UNION ALL
SELECT 'site_traffic' AS table_name, 'bounce_rate' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(bounce_rate) AS null_count FROM site_traffic
UNION ALL
SELECT 'site_traffic' AS table_name, 'avg_session_duration_sec' AS column_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count, count(*) - count(avg_session_duration_sec) AS null_count FROM site_traffic
UNION ALL
SELECT 'daily_totals' AS table_name, 'sale_date' AS column_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count, count(*) - count(sale_date) AS null_count FROM daily_totals
UNION ALL
SELECT 'daily_totals' AS table_name, 'revenue' AS column_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count, count(*) - count(revenue) AS null_count FROM daily_totals
UNION ALL
SELECT 'daily_totals' AS table_name, 'cogs' AS column_name, count(*) AS row_count, CAST(3 AS INTEGER) AS column_count, count(*) - count(cogs) AS null_count FROM daily_totals
