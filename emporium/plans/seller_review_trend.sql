-- Per seller and purchase month: scored orders, mean order score, share scoring 2 or less.
WITH sc AS (SELECT order_id, avg(review_score::DOUBLE) AS score
            FROM (SELECT DISTINCT order_id, review_id, review_score FROM reviews) WHERE review_score IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, seller_id, any_value(order_date) AS order_date FROM order_lines
      WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY 1, 2)
SELECT p.seller_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders, avg(score) AS avg_score,
       avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_share
FROM p JOIN sc USING (order_id) GROUP BY 1, 2, 3
