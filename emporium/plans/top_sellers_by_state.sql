-- Q3: per seller state, every seller with the state's highest total fact revenue.
WITH t AS (
  SELECT m.seller_state, f.seller_id, CAST(sum(f.revenue) AS DECIMAL(18,2)) AS total_revenue
  FROM fact_order_items f JOIN merchants m USING (seller_id) GROUP BY 1, 2
)
SELECT seller_state, seller_id, total_revenue FROM t
WHERE total_revenue = (SELECT max(total_revenue) FROM t t2 WHERE t2.seller_state = t.seller_state)
