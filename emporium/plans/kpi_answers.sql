-- Row counts of the three answers.
WITH q3 AS (
  SELECT m.seller_state, f.seller_id, sum(f.revenue) AS total_revenue
  FROM fact_order_items f JOIN merchants m USING (seller_id) GROUP BY 1, 2
)
SELECT 'Q1' AS answer, CAST(count(*) AS BIGINT) AS row_count FROM revenue_by_state_month
UNION ALL
SELECT 'Q2', CAST(least(2, count(DISTINCT product_category_name_english)) AS BIGINT)
FROM fact_order_items JOIN dim_product USING (product_id)
UNION ALL
SELECT 'Q3', CAST(count(*) AS BIGINT) FROM q3
WHERE total_revenue = (SELECT max(total_revenue) FROM q3 x WHERE x.seller_state = q3.seller_state)
