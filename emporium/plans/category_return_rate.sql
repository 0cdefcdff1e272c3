WITH t AS (
  SELECT order_id, product_id, seller_id, sum(revenue) AS revenue FROM order_lines
  WHERE order_status NOT IN ('canceled', 'unavailable') AND delivery_date IS NOT NULL GROUP BY 1, 2, 3
),
r AS (SELECT DISTINCT order_id, product_id, seller_id FROM return_requests),
f AS (SELECT t.*, r.order_id IS NOT NULL AS returned FROM t LEFT JOIN r USING (order_id, product_id, seller_id))
SELECT coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category, CAST(count(*) AS BIGINT) AS delivered_lines,
       CAST(count(*) FILTER (WHERE returned) AS BIGINT) AS returned_lines,
       (count(*) FILTER (WHERE returned))::DOUBLE / count(*) AS return_rate,
       CAST(coalesce(sum(revenue) FILTER (WHERE returned), 0) AS DECIMAL(18,2)) AS returned_revenue
FROM f l
  LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
  LEFT JOIN category_names c USING (product_category_name)
GROUP BY 1
