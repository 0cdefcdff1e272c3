WITH p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM order_rollup
           WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) * 100 END AS repeat_rate_pct
FROM p
