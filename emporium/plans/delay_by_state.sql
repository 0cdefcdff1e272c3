WITH s AS (
  SELECT customer_state, count(*) AS delivered_orders, avg(delivery_delay::DOUBLE) AS avg_delay,
         count(*) FILTER (WHERE delivery_delay > 0) AS late_orders,
         avg(delivery_delay::DOUBLE) FILTER (WHERE delivery_delay > 0) AS avg_delay_when_late,
         max(delivery_delay) AS max_delay
  FROM order_rollup WHERE delivery_date IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1
)
SELECT customer_state, CAST(delivered_orders AS BIGINT) AS delivered_orders, avg_delay, CAST(late_orders AS BIGINT) AS late_orders,
       avg_delay_when_late, CAST(max_delay AS INTEGER) AS max_delay,
       CAST(rank() OVER (ORDER BY avg_delay DESC) AS INTEGER) AS delay_rank
FROM s
