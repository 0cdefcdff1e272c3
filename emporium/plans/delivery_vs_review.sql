WITH o AS (SELECT r.*, sc.score FROM order_rollup r JOIN (SELECT order_id, avg(review_score::DOUBLE) AS score FROM (SELECT DISTINCT order_id, review_id, review_score FROM reviews) WHERE review_score IS NOT NULL GROUP BY 1) sc USING (order_id) WHERE r.delivery_date IS NOT NULL)
SELECT CAST(floor(delivery_days / 7.0) AS INTEGER) AS bucket, delivery_delay > 0 AS late, CAST(count(*) AS BIGINT) AS orders,
       avg(score) AS avg_score, avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_share
FROM o GROUP BY 1, 2
