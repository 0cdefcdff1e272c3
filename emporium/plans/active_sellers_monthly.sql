SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS active_sellers
FROM (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')) GROUP BY 1, 2
