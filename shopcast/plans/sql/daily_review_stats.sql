-- Mean rating, rating count and low-rating share per review date.
SELECT review_date, avg(rating) AS avg_rating, count(rating) AS ratings,
       CAST(count(CASE WHEN rating <= 2 THEN 1 END) AS DOUBLE) / greatest(count(rating), 1) AS low_rate
FROM product_reviews GROUP BY review_date
