WITH s AS (SELECT order_id, product_id, seller_id, delivery_date, revenue FROM order_lines
           WHERE order_status NOT IN ('canceled', 'unavailable') AND delivery_date IS NOT NULL),
r AS (SELECT order_id, product_id, seller_id, min(requested_at) AS asked FROM return_requests GROUP BY ALL),
e AS (
  SELECT seller_id, date_trunc('month', delivery_date)::DATE AS month, revenue AS credited, 0 AS returned FROM s
  UNION ALL SELECT seller_id, date_trunc('month', asked)::DATE, 0, revenue FROM s JOIN r USING (order_id, product_id, seller_id)
),
f AS (SELECT seller_id, min(month) AS first_month FROM e GROUP BY 1),
g AS (SELECT seller_id, unnest(generate_series(first_month, (SELECT max(month) FROM e), INTERVAL 1 MONTH))::DATE AS month FROM f),
t AS (SELECT seller_id, month, coalesce(sum(credited), 0) AS credited, coalesce(sum(returned), 0) AS returned FROM g LEFT JOIN e USING (seller_id, month) GROUP BY ALL)
SELECT seller_id, month, CAST(credited AS DECIMAL(18,2)) AS credited, CAST(returned AS DECIMAL(18,2)) AS returned,
       CAST(sum(credited - returned) OVER (PARTITION BY seller_id ORDER BY month) AS DECIMAL(18,2)) AS balance FROM t
