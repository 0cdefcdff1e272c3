WITH p AS (
  SELECT DISTINCT order_id, seller_id, delivery_delay, delivery_days FROM order_lines
  WHERE order_status NOT IN ('canceled', 'unavailable') AND delivery_date IS NOT NULL
),
s AS (
  SELECT seller_id, count(*) AS orders, avg(delivery_delay::DOUBLE) AS avg_delay, avg(delivery_days::DOUBLE) AS avg_delivery_days,
         avg(CASE WHEN delivery_delay > 0 THEN 1.0 ELSE 0.0 END) AS late_share
  FROM p GROUP BY 1
)
SELECT seller_id, CAST(orders AS BIGINT) AS orders, avg_delay, avg_delivery_days, late_share::DOUBLE AS late_share,
       CAST(rank() OVER (ORDER BY avg_delay DESC) AS INTEGER) AS delay_rank
FROM s
