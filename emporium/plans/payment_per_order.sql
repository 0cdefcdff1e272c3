WITH p AS (SELECT DISTINCT * FROM payments),
o AS (SELECT order_id, sum(payment_value) AS paid, count(*) AS n FROM p GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(sum(paid) AS DECIMAL(18,2)) AS total_value,
       sum(paid)::DOUBLE / count(*) AS avg_paid_per_order, avg(n::DOUBLE) AS avg_payments_per_order,
       CAST(max(paid) AS DECIMAL(18,2)) AS max_paid
FROM o
