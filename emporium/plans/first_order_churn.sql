WITH o AS (
  SELECT r.customer_unique_id, r.order_date,
         row_number() OVER (PARTITION BY r.customer_unique_id ORDER BY h.order_purchase_timestamp, r.order_id) AS n
  FROM order_rollup r JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers) h USING (order_id)
  WHERE r.customer_unique_id IS NOT NULL
),
a AS (SELECT max(order_date) + INTERVAL 1 DAY AS as_of FROM o),
p AS (
  SELECT customer_unique_id, max(order_date) FILTER (WHERE n = 1) AS first_date,
         max(order_date) FILTER (WHERE n = 2) AS second_date
  FROM o WHERE n <= 2 GROUP BY 1
),
e AS (SELECT p.* FROM p, a WHERE p.first_date <= CAST(a.as_of - INTERVAL 180 DAY AS DATE))
SELECT CAST(count(*) AS BIGINT) AS eligible_customers,
       CAST(count(*) FILTER (WHERE second_date IS NULL OR date_diff('day', first_date, second_date) > 180) AS BIGINT) AS churned_customers,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE second_date IS NULL OR date_diff('day', first_date, second_date) > 180))::DOUBLE / count(*) * 100 END AS churn_pct
FROM e
