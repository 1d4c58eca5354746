-- Mean and spread of delivery days, mean fee and parcel count per ship date.
WITH s AS (SELECT ship_date, shipping_fee, CASE WHEN delivery_date IS NULL THEN NULL WHEN date_diff('day', ship_date, delivery_date) < 0 THEN 0 ELSE date_diff('day', ship_date, delivery_date) END AS dd FROM shipments)
SELECT ship_date, CAST(avg(dd) AS DOUBLE) AS avg_delivery_days, coalesce(stddev_samp(dd), 0.0) AS std_delivery_days,
       avg(shipping_fee) AS avg_fee, count(*) AS parcels
FROM s GROUP BY ship_date
