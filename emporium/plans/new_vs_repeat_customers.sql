WITH pm AS (SELECT DISTINCT customer_unique_id, year(order_date) AS year, month(order_date) AS month
            FROM order_rollup WHERE customer_unique_id IS NOT NULL),
f AS (SELECT customer_unique_id, min(year * 100 + month) AS first_ym FROM pm GROUP BY 1)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE year * 100 + month = first_ym) AS BIGINT) AS new_customers,
       CAST(count(*) - count(*) FILTER (WHERE year * 100 + month = first_ym) AS BIGINT) AS repeat_customers,
       (count(*) FILTER (WHERE year * 100 + month = first_ym))::DOUBLE / count(*) AS new_share
FROM pm JOIN f USING (customer_unique_id) GROUP BY 1, 2
