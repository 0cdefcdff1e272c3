WITH h AS (SELECT DISTINCT order_id, customer_id, order_status, order_delivered_customer_date AS got, order_delivered_carrier_date AS sent FROM order_headers),
u AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id FROM order_units),
p AS (SELECT DISTINCT product_id, product_category_name FROM products),
f AS (
  SELECT 'unit_without_order' AS check_name, order_id NOT IN (SELECT order_id FROM h) AS fails FROM u
  UNION ALL SELECT 'unit_without_product', product_id NOT IN (SELECT product_id FROM p) FROM u
  UNION ALL SELECT 'unit_without_seller', seller_id NOT IN (SELECT seller_id FROM merchants) FROM u
  UNION ALL SELECT 'order_without_buyer', customer_id NOT IN (SELECT customer_id FROM buyers) FROM h
  UNION ALL SELECT 'order_without_units', order_id NOT IN (SELECT order_id FROM u) FROM h
  UNION ALL SELECT 'delivered_without_date', order_status = 'delivered' AND got IS NULL FROM h
  UNION ALL SELECT 'delivered_before_carrier', coalesce(got < sent, FALSE) FROM h
  UNION ALL SELECT 'product_without_english', coalesce(product_category_name NOT IN (SELECT product_category_name FROM category_names), TRUE) FROM p
  UNION ALL SELECT 'payment_without_order', order_id NOT IN (SELECT order_id FROM h) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments)
  UNION ALL SELECT 'review_without_order', order_id NOT IN (SELECT order_id FROM h) FROM (SELECT DISTINCT order_id, review_id FROM reviews)
)
SELECT check_name, count(*) AS checked, count(*) FILTER (WHERE fails) AS failed, (count(*) FILTER (WHERE fails))::DOUBLE / count(*) AS failed_share
FROM f GROUP BY check_name
