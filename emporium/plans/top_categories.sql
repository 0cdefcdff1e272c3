-- Q2: the two English categories with the highest fact revenue.
SELECT d.product_category_name_english, CAST(sum(f.count) AS BIGINT) AS quantity_sold,
       CAST(round(sum(f.revenue), 2) AS DECIMAL(18,2)) AS total_revenue
FROM fact_order_items f JOIN dim_product d USING (product_id)
GROUP BY 1 ORDER BY total_revenue DESC, 1 ASC LIMIT 2
