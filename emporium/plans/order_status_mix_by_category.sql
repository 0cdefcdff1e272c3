WITH l AS (
  SELECT DISTINCT coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category, l.order_id, l.order_status
  FROM order_lines l
  LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
  LEFT JOIN category_names c USING (product_category_name)
),
s AS (SELECT category, order_status, count(*) AS orders FROM l GROUP BY 1, 2),
t AS (SELECT category, count(DISTINCT order_id) AS total FROM l GROUP BY 1)
SELECT s.category, s.order_status, CAST(s.orders AS BIGINT) AS orders, s.orders::DOUBLE / t.total * 100 AS pct
FROM s JOIN t USING (category)
