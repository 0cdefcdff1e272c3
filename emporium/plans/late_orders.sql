SELECT CAST(count(*) AS BIGINT) AS delivered_orders, CAST(count(*) FILTER (WHERE delivery_delay > 0) AS BIGINT) AS late_orders,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE delivery_delay > 0))::DOUBLE / count(*) END AS late_share
FROM order_rollup WHERE delivery_date IS NOT NULL
