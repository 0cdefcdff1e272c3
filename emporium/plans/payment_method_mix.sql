WITH p AS (SELECT DISTINCT * FROM payments),
t AS (SELECT payment_type, count(DISTINCT order_id) AS orders, count(*) AS payments, sum(payment_value) AS value FROM p GROUP BY 1)
SELECT payment_type, CAST(orders AS BIGINT) AS orders, CAST(payments AS BIGINT) AS payments, CAST(value AS DECIMAL(18,2)) AS value,
       CASE WHEN sum(value) OVER () = 0 THEN NULL ELSE value::DOUBLE / (sum(value) OVER ())::DOUBLE END AS value_share
FROM t
