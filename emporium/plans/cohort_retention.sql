WITH o AS (SELECT customer_unique_id AS p, date_trunc('month', order_date)::DATE AS m, revenue FROM order_rollup WHERE customer_unique_id IS NOT NULL),
f AS (SELECT p, min(m) AS cohort_month FROM o GROUP BY p),
c AS (SELECT cohort_month, count(*) AS customers FROM f GROUP BY 1),
g AS (
  SELECT cohort_month, customers, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(m) FROM o)))) AS months_since FROM c
),
a AS (
  SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, count(DISTINCT p) AS active, sum(revenue) AS revenue
  FROM o JOIN f USING (p) GROUP BY 1, 2
)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, customers, coalesce(active, 0) AS active,
       coalesce(active, 0)::DOUBLE / customers AS retention, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM g LEFT JOIN a USING (cohort_month, months_since)
