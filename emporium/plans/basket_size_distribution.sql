-- Sales orders per number of distinct products in the basket.
WITH b AS (SELECT order_id, count(DISTINCT product_id) AS basket_size FROM order_lines
           WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY 1),
s AS (SELECT basket_size, count(*) AS orders FROM b GROUP BY 1)
SELECT CAST(basket_size AS INTEGER) AS basket_size, CAST(orders AS BIGINT) AS orders,
       orders::DOUBLE / sum(orders) OVER () AS share,
       CAST(orders * basket_size * (basket_size - 1) / 2 AS BIGINT) AS pairs
FROM s
