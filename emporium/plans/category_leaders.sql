WITH t AS (
  SELECT coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category, sum(l.revenue) AS revenue, sum(l.quantity) AS units
  FROM order_lines l
  LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
  LEFT JOIN category_names c USING (product_category_name)
  WHERE l.order_status NOT IN ('canceled', 'unavailable') GROUP BY 1
)
SELECT category, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS units_rank
FROM t
