WITH t AS (SELECT seller_id, sum(revenue) AS revenue, sum(quantity) AS units, count(DISTINCT order_id) AS orders FROM (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS position, seller_id,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders
FROM t ORDER BY revenue DESC, seller_id LIMIT 10
