WITH t AS (
  SELECT coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category, sum(l.quantity) AS units, sum(l.price * l.quantity) AS iv,
         sum(l.freight_value * l.quantity) AS fv, sum(l.revenue) AS rv
  FROM order_lines l
  LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
  LEFT JOIN category_names c USING (product_category_name)
  WHERE l.order_status NOT IN ('canceled', 'unavailable') GROUP BY 1
)
SELECT category, CAST(units AS BIGINT) AS units, iv::DOUBLE / units AS avg_selling_price,
       CASE WHEN rv = 0 THEN NULL ELSE fv::DOUBLE / rv::DOUBLE END AS freight_share
FROM t
