-- Catalog-wide stock totals and mean rates per snapshot date.
SELECT snapshot_date,
       CAST(sum(stock_on_hand) AS BIGINT) AS stock_on_hand, CAST(sum(units_received) AS BIGINT) AS units_received,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(stockout_flag) AS BIGINT) AS n_stockout,
       CAST(sum(overstock_flag) AS BIGINT) AS n_overstock, CAST(sum(reorder_flag) AS BIGINT) AS n_reorder,
       CAST(sum(stockout_days) AS BIGINT) AS stockout_days,
       avg(fill_rate) AS fill_rate, avg(days_of_supply) AS days_of_supply, avg(sell_through_rate) AS sell_through,
       count(DISTINCT product_id) AS n_products
FROM stock_snapshots GROUP BY snapshot_date
