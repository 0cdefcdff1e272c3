WITH p AS (SELECT DISTINCT order_id, seller_id FROM (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable'))),
s AS (SELECT seller_id, count(*) AS orders, avg(score) AS avg_score FROM p JOIN (SELECT order_id, avg(review_score::DOUBLE) AS score FROM (SELECT DISTINCT order_id, review_id, review_score FROM reviews) WHERE review_score IS NOT NULL GROUP BY 1) sc USING (order_id) GROUP BY 1 HAVING count(*) >= 5),
b AS (SELECT 'best' AS list, CAST(row_number() OVER (ORDER BY avg_score DESC, orders DESC, seller_id) AS INTEGER) AS position, * FROM s),
w AS (SELECT 'worst' AS list, CAST(row_number() OVER (ORDER BY avg_score ASC, orders DESC, seller_id) AS INTEGER) AS position, * FROM s)
SELECT list, position, seller_id, CAST(orders AS BIGINT) AS orders, avg_score FROM b WHERE position <= 10
UNION ALL
SELECT list, position, seller_id, CAST(orders AS BIGINT), avg_score FROM w WHERE position <= 10
