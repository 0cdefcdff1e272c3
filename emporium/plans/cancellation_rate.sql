WITH h AS (SELECT DISTINCT * FROM order_headers)
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled_orders,
       (count(*) FILTER (WHERE order_status = 'canceled'))::DOUBLE / count(*) AS cancellation_rate
FROM h
