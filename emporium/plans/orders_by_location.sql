-- Placed orders per customer state and per (state, city), ranked within each level.
WITH o AS (
  SELECT DISTINCT h.order_id, b.customer_state,
         lower(trim(regexp_replace(b.customer_city, '\s+', ' ', 'g'))) AS customer_city
  FROM (SELECT DISTINCT order_id, customer_id FROM order_headers) h
  JOIN (SELECT DISTINCT customer_id, customer_state, customer_city FROM buyers) b USING (customer_id)
),
s AS (SELECT 'state' AS level, customer_state, CAST(NULL AS VARCHAR) AS customer_city, count(*) AS orders FROM o GROUP BY 2),
c AS (SELECT 'city' AS level, customer_state, customer_city, count(*) AS orders FROM o GROUP BY 2, 3),
u AS (SELECT * FROM s UNION ALL SELECT * FROM c)
SELECT level, customer_state, customer_city, CAST(orders AS BIGINT) AS orders,
       CAST(rank() OVER (PARTITION BY level ORDER BY orders DESC) AS INTEGER) AS rank
FROM u
