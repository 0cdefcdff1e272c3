WITH s AS (
  SELECT customer_state, count(*) AS orders, sum(freight) AS freight, sum(revenue) AS revenue
  FROM order_rollup WHERE customer_state IS NOT NULL GROUP BY 1
)
SELECT customer_state, CAST(orders AS BIGINT) AS orders, CAST(freight AS DECIMAL(18,2)) AS freight,
       freight::DOUBLE / orders AS freight_per_order,
       CASE WHEN revenue = 0 THEN NULL ELSE freight::DOUBLE / revenue::DOUBLE END AS freight_share,
       CAST(rank() OVER (ORDER BY freight::DOUBLE / orders DESC) AS INTEGER) AS freight_rank
FROM s
