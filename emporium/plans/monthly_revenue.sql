SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY 1, 2
