-- Order lines: distinct units of known orders grouped by (order, product, seller, price, freight).
WITH u AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_units),
h AS (SELECT DISTINCT * FROM order_headers),
g AS (
  SELECT order_id, product_id, seller_id, price, freight_value, count(*) AS quantity
  FROM u GROUP BY order_id, product_id, seller_id, price, freight_value
)
SELECT g.order_id, g.product_id, g.seller_id, g.price, g.freight_value,
       CAST(g.quantity AS BIGINT) AS quantity,
       CAST((g.price + g.freight_value) * g.quantity AS DECIMAL(18,2)) AS revenue,
       h.customer_id, h.order_status,
       CAST(h.order_purchase_timestamp AS DATE) AS order_date,
       CAST(h.order_delivered_customer_date AS DATE) AS delivery_date,
       CAST(h.order_estimated_delivery_date AS DATE) AS estimated_date,
       CAST(date_diff('day', CAST(h.order_purchase_timestamp AS DATE), CAST(h.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
       CAST(date_diff('day', CAST(h.order_estimated_delivery_date AS DATE), CAST(h.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay
FROM g JOIN h USING (order_id)
