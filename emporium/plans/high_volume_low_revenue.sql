WITH t AS (
  SELECT coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category, sum(l.quantity) AS units, sum(l.revenue) AS revenue,
         sum(l.revenue)::DOUBLE / sum(l.quantity) AS revenue_per_unit
  FROM order_lines l
  LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
  LEFT JOIN category_names c USING (product_category_name)
  WHERE l.order_status NOT IN ('canceled', 'unavailable') GROUP BY 1
),
m AS (SELECT quantile_cont(units::DOUBLE, 0.5) AS mu, quantile_cont(revenue_per_unit, 0.5) AS mr FROM t)
SELECT category, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(18,2)) AS revenue, revenue_per_unit
FROM t, m WHERE units::DOUBLE >= m.mu AND revenue_per_unit < m.mr
