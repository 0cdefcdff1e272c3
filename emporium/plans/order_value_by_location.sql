WITH o AS (SELECT * FROM order_rollup WHERE customer_unique_id IS NOT NULL AND customer_state IS NOT NULL),
ps AS (SELECT customer_state, customer_unique_id, avg(revenue::DOUBLE) AS pv, count(*) AS n FROM o GROUP BY 1, 2),
pc AS (SELECT customer_state, customer_city, customer_unique_id, avg(revenue::DOUBLE) AS pv, count(*) AS n FROM o GROUP BY 1, 2, 3)
SELECT 'state' AS level, customer_state, CAST(NULL AS VARCHAR) AS customer_city, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(n) AS BIGINT) AS orders, avg(pv) AS avg_order_value FROM ps GROUP BY 2
UNION ALL
SELECT 'city', customer_state, customer_city, CAST(count(*) AS BIGINT), CAST(sum(n) AS BIGINT), avg(pv) FROM pc GROUP BY 2, 3
