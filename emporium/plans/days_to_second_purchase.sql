WITH o AS (
  SELECT r.customer_unique_id, r.order_id, r.order_date,
         row_number() OVER (PARTITION BY r.customer_unique_id ORDER BY h.order_purchase_timestamp, r.order_id) AS n
  FROM order_rollup r JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers) h USING (order_id)
  WHERE r.customer_unique_id IS NOT NULL
),
g AS (
  SELECT date_diff('day', max(order_date) FILTER (WHERE n = 1), max(order_date) FILTER (WHERE n = 2)) AS gap
  FROM o WHERE n <= 2 GROUP BY customer_unique_id HAVING count(*) = 2
)
SELECT CAST(count(*) AS BIGINT) AS customers_with_second, avg(gap::DOUBLE) AS avg_days,
       quantile_cont(gap::DOUBLE, 0.5) AS median_days
FROM g
