WITH sc AS (SELECT order_id, avg(review_score::DOUBLE) AS score
            FROM (SELECT DISTINCT order_id, review_id, review_score FROM reviews) WHERE review_score IS NOT NULL GROUP BY 1),
pr AS (
  SELECT DISTINCT l.order_id, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM order_lines l
  LEFT JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p USING (product_id)
  LEFT JOIN category_names c USING (product_category_name)
  WHERE l.order_status NOT IN ('canceled', 'unavailable')
),
s AS (SELECT category, count(*) AS orders, avg(score) AS avg_score, avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_share
      FROM pr JOIN sc USING (order_id) GROUP BY 1)
SELECT category, CAST(orders AS BIGINT) AS orders, avg_score, low_share,
       CAST(rank() OVER (ORDER BY avg_score ASC) AS INTEGER) AS score_rank
FROM s
