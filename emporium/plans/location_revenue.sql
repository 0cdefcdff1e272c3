WITH o AS (SELECT * FROM order_rollup WHERE customer_state IS NOT NULL),
u AS (
  SELECT 'state' AS level, customer_state, CAST(NULL AS VARCHAR) AS customer_city, count(*) AS orders, sum(revenue) AS revenue FROM o GROUP BY 2
  UNION ALL
  SELECT 'city', customer_state, customer_city, count(*), sum(revenue) FROM o GROUP BY 2, 3
)
SELECT level, customer_state, customer_city, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY level ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM u
