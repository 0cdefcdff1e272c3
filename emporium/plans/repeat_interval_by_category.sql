WITH o AS (
  SELECT r.customer_unique_id AS p, r.order_id, r.order_date,
         row_number() OVER w AS n, lead(r.order_date) OVER w AS next_date
  FROM order_rollup r JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers) h USING (order_id)
  WHERE r.customer_unique_id IS NOT NULL
  WINDOW w AS (PARTITION BY r.customer_unique_id ORDER BY h.order_purchase_timestamp, r.order_id)
),
c AS (
  SELECT DISTINCT o.order_id, date_diff('day', o.order_date, o.next_date) AS gap,
         coalesce(e.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM o JOIN order_lines l USING (order_id)
    LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
    LEFT JOIN category_names e USING (product_category_name)
  WHERE o.n = 1
)
SELECT category, count(*) AS customers, count(gap) AS repeat_customers, avg(gap::DOUBLE) AS avg_days,
       quantile_cont(gap::DOUBLE, 0.5) AS median_days
FROM c GROUP BY category
