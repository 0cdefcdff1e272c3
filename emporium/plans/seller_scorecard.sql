SELECT seller_id, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, sum(quantity)::DOUBLE / count(DISTINCT order_id) AS units_per_order,
       sum(revenue)::DOUBLE / count(DISTINCT order_id) AS avg_order_revenue
FROM (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')) GROUP BY 1
