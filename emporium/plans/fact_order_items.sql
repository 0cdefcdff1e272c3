-- Warehouse fact: count per (order, product, seller) repeated on each price row, calendar-bounded.
SELECT md5(concat_ws(chr(31), order_id, product_id, seller_id, CAST(price AS VARCHAR), CAST(freight_value AS VARCHAR))) AS order_item_key,
       order_id, product_id, seller_id, price, freight_value,
       CAST(sum(quantity) OVER (PARTITION BY order_id, product_id, seller_id) AS BIGINT) AS count,
       CAST((price + freight_value) * sum(quantity) OVER (PARTITION BY order_id, product_id, seller_id) AS DECIMAL(18,2)) AS revenue,
       customer_id, order_status, delivery_days, delivery_delay, order_date, delivery_date,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(delivery_date, '%Y%m%d') AS INTEGER) AS delivery_date_key
FROM order_lines
WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
  AND delivery_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
