-- Q1: fact revenue per customer state, year and month name of the order date.
SELECT b.customer_state AS state, CAST(year(f.order_date) AS INTEGER) AS year,
       strftime(f.order_date, '%B') AS month_name, CAST(sum(f.revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact_order_items f JOIN (SELECT DISTINCT customer_id, customer_state FROM buyers) b USING (customer_id)
GROUP BY 1, 2, 3
