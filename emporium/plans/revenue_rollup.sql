WITH o AS (SELECT customer_state, year(order_date) AS year, month(order_date) AS month, revenue FROM order_rollup)
SELECT 'year' AS level, CAST(NULL AS VARCHAR) AS customer_state, CAST(year AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(count(*) AS BIGINT) AS orders FROM o GROUP BY year
UNION ALL
SELECT 'month', NULL, CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(sum(revenue) AS DECIMAL(18,2)), CAST(count(*) AS BIGINT)
FROM o GROUP BY year, month
UNION ALL
SELECT 'state_year', customer_state, CAST(year AS INTEGER), NULL, CAST(sum(revenue) AS DECIMAL(18,2)), CAST(count(*) AS BIGINT)
FROM o WHERE customer_state IS NOT NULL GROUP BY customer_state, year
UNION ALL
SELECT 'state_month', customer_state, CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(sum(revenue) AS DECIMAL(18,2)), CAST(count(*) AS BIGINT)
FROM o WHERE customer_state IS NOT NULL GROUP BY customer_state, year, month
