WITH t AS (SELECT DISTINCT order_id, product_id, seller_id FROM (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')) WHERE delivery_date IS NOT NULL),
r AS (SELECT DISTINCT order_id, product_id, seller_id FROM return_requests),
f AS (SELECT t.*, r.order_id IS NOT NULL AS returned FROM t LEFT JOIN r USING (order_id, product_id, seller_id))
SELECT seller_id, CAST(count(*) AS BIGINT) AS delivered_lines, CAST(count(*) FILTER (WHERE returned) AS BIGINT) AS returned_lines,
       (count(*) FILTER (WHERE returned))::DOUBLE / count(*) AS return_rate
FROM f GROUP BY 1
