WITH a AS (SELECT * FROM revenue_by_state_month WHERE month_name IS NOT NULL AND year IS NOT NULL),
m AS (SELECT month_name, sum(total_revenue) FILTER (WHERE year = 2016) AS y16, sum(total_revenue) FILTER (WHERE year = 2017) AS y17,
             sum(total_revenue) FILTER (WHERE year = 2018) AS y18 FROM a GROUP BY 1)
SELECT month_name AS month,
       CAST(list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month_name) AS INTEGER) AS month_number,
       coalesce(round(y16, 2)::DOUBLE, 0.0) AS "2016", coalesce(round(y17, 2)::DOUBLE, 0.0) AS "2017", coalesce(round(y18, 2)::DOUBLE, 0.0) AS "2018"
FROM m
