WITH m AS (SELECT month_name, round(avg(total_revenue), 2) AS v FROM revenue_by_state_month
           WHERE state IS NOT NULL AND month_name IS NOT NULL GROUP BY 1)
SELECT month_name AS month,
       CAST(list_position(['January','February','March','April','May','June','July','August','September','October','November','December'], month_name) AS INTEGER) AS month_number,
       v::DOUBLE AS revenue, '$' || format('{:,.2f}', v::DOUBLE) AS formatted_revenue
FROM m
