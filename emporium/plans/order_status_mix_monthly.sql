WITH h AS (SELECT DISTINCT * FROM order_headers),
s AS (SELECT year(order_purchase_timestamp) AS year, month(order_purchase_timestamp) AS month, order_status, count(*) AS orders
      FROM h GROUP BY 1, 2, 3)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, order_status, CAST(orders AS BIGINT) AS orders,
       orders::DOUBLE / sum(orders) OVER (PARTITION BY year, month) * 100 AS pct
FROM s
