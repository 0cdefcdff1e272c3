WITH o AS (SELECT * FROM order_rollup WHERE delivery_date IS NOT NULL),
c AS (SELECT quantile_cont(revenue::DOUBLE, [0.25, 0.5, 0.75]) AS cuts FROM o),
q AS (SELECT o.*, 1 + len(list_filter(c.cuts, lambda x: x < o.revenue::DOUBLE)) AS size_quartile FROM o, c)
SELECT CAST(size_quartile AS INTEGER) AS size_quartile, CAST(count(*) AS BIGINT) AS orders,
       CAST(min(revenue) AS DECIMAL(18,2)) AS min_revenue, CAST(max(revenue) AS DECIMAL(18,2)) AS max_revenue,
       avg(delivery_days::DOUBLE) AS avg_delivery_days, avg(delivery_delay::DOUBLE) AS avg_delay,
       avg(CASE WHEN delivery_delay > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM q GROUP BY 1
