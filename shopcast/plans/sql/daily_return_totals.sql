-- Return rows, refunds and returned quantity per return date.
SELECT return_date, count(*) AS returns,
       CAST(coalesce(sum(CAST(refund_amount AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS refund,
       CAST(sum(return_quantity) AS BIGINT) AS quantity
FROM return_lines GROUP BY return_date
