SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       sum(revenue)::DOUBLE / count(*) AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS tenure_days
FROM order_rollup WHERE customer_unique_id IS NOT NULL GROUP BY 1
