WITH t AS (SELECT year(order_date) AS y, month(order_date) AS month, sum(revenue)::DOUBLE AS total
           FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY 1, 2),
m AS (SELECT month, count(*) AS months_observed, avg(total) AS avg_monthly_revenue FROM t GROUP BY 1)
SELECT CAST(month AS INTEGER) AS month, CAST(months_observed AS BIGINT) AS months_observed, avg_monthly_revenue,
       avg_monthly_revenue / (SELECT avg(total) FROM t) AS seasonal_index,
       CAST(rank() OVER (ORDER BY avg_monthly_revenue DESC) AS INTEGER) AS season_rank
FROM m
