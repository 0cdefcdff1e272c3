SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders, avg(delivery_days::DOUBLE) AS avg_delivery_days,
       avg(CASE WHEN delivery_delay > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM order_rollup WHERE delivery_date IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1
