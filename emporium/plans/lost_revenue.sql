WITH l AS (SELECT * FROM order_lines WHERE order_status IN ('canceled', 'unavailable'))
SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS lost_revenue FROM l GROUP BY 1
UNION ALL
SELECT 'total', CAST(count(DISTINCT order_id) AS BIGINT), CAST(sum(quantity) AS BIGINT), CAST(sum(revenue) AS DECIMAL(18,2))
FROM l HAVING count(*) > 0
