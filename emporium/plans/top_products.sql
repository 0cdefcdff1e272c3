WITH p AS (
  SELECT product_id, sum(revenue) AS revenue, sum(quantity) AS units, count(DISTINCT order_id) AS orders
  FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY 1
),
u AS (
  SELECT 'revenue' AS measure, product_id, CAST(revenue AS DECIMAL(18,2)) AS value FROM p
  UNION ALL SELECT 'units', product_id, CAST(units AS DECIMAL(18,2)) FROM p
  UNION ALL SELECT 'orders', product_id, CAST(orders AS DECIMAL(18,2)) FROM p
),
r AS (SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, product_id ASC) AS INTEGER) AS position,
             product_id, value FROM u)
SELECT measure, position, product_id, value FROM r WHERE position <= 10
