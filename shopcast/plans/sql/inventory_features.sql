-- Totals of the previous calendar month's latest stock snapshot, per sale date.
WITH s AS (SELECT *, CAST(date_trunc('month', snapshot_date) AS DATE) AS m FROM stock_snapshots),
lt AS (SELECT m, max(snapshot_date) AS d FROM s GROUP BY m),
agg AS (
  SELECT s.m,
         CAST(sum(stock_on_hand) AS DOUBLE) AS inv_stock_on_hand, CAST(sum(units_received) AS DOUBLE) AS inv_units_received,
         CAST(sum(units_sold) AS DOUBLE) AS inv_units_sold, avg(fill_rate) AS inv_fill_rate,
         avg(days_of_supply) AS inv_days_of_supply, avg(sell_through_rate) AS inv_sell_through,
         CAST(sum(stockout_flag) AS DOUBLE) AS inv_n_stockout, CAST(sum(overstock_flag) AS DOUBLE) AS inv_n_overstock,
         CAST(sum(reorder_flag) AS DOUBLE) AS inv_n_reorder, CAST(sum(stockout_days) AS DOUBLE) AS inv_stockout_days
  FROM s JOIN lt ON lt.m = s.m AND lt.d = s.snapshot_date GROUP BY s.m)
SELECT t.sale_date, agg.inv_stock_on_hand, agg.inv_units_received, agg.inv_units_sold, agg.inv_fill_rate,
       agg.inv_days_of_supply, agg.inv_sell_through, agg.inv_n_stockout, agg.inv_n_overstock,
       agg.inv_n_reorder, agg.inv_stockout_days
FROM (SELECT DISTINCT sale_date FROM daily_totals WHERE sale_date IS NOT NULL) t LEFT JOIN agg ON agg.m = CAST(date_trunc('month', t.sale_date) - INTERVAL 1 MONTH AS DATE)
