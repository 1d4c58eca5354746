-- Orders and payments of shoppers by month of first order and months since then.
WITH o AS (
  SELECT order_id, any_value(shopper_id) AS shopper_id, any_value(order_date) AS order_date,
         any_value(payment_value) AS payment_value
  FROM shop_orders WHERE order_date IS NOT NULL GROUP BY order_id),
f AS (SELECT shopper_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM o GROUP BY shopper_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, date_diff('month', f.cohort_month, o.order_date)::INT AS months_since, s.cohort_size,
       count(DISTINCT o.shopper_id) AS active_shoppers, count(*) AS orders,
       coalesce(sum(o.payment_value::DECIMAL(18,2)), 0)::DECIMAL(38,2) AS payment_value,
       count(DISTINCT o.shopper_id) / s.cohort_size AS retention
FROM o JOIN f ON f.shopper_id = o.shopper_id JOIN s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, date_diff('month', f.cohort_month, o.order_date), s.cohort_size
