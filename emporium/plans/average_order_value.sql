SELECT CAST(count(*) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
       sum(revenue)::DOUBLE / count(*) AS aov, quantile_cont(revenue::DOUBLE, 0.5) AS median_order_value
FROM order_rollup
