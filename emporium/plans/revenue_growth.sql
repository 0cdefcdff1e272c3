WITH s AS (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')),
mt AS (SELECT date_trunc('month', order_date) AS p, sum(revenue) AS revenue FROM s GROUP BY 1),
ms AS (SELECT unnest(generate_series((SELECT min(p) FROM mt), (SELECT max(p) FROM mt), INTERVAL 1 MONTH)) AS p),
mf AS (SELECT ms.p, coalesce(mt.revenue, 0) AS revenue FROM ms LEFT JOIN mt ON CAST(ms.p AS DATE) = CAST(mt.p AS DATE)),
qt AS (SELECT date_trunc('quarter', order_date) AS p, sum(revenue) AS revenue FROM s GROUP BY 1),
qs AS (SELECT unnest(generate_series((SELECT min(p) FROM qt), (SELECT max(p) FROM qt), INTERVAL 3 MONTH)) AS p),
qf AS (SELECT qs.p, coalesce(qt.revenue, 0) AS revenue FROM qs LEFT JOIN qt ON CAST(qs.p AS DATE) = CAST(qt.p AS DATE)),
m AS (SELECT 'month' AS grain, p, revenue, lag(revenue, 1) OVER (ORDER BY p) AS pr, lag(revenue, 12) OVER (ORDER BY p) AS yr FROM mf),
q AS (SELECT 'quarter' AS grain, p, revenue, lag(revenue, 1) OVER (ORDER BY p) AS pr, lag(revenue, 4) OVER (ORDER BY p) AS yr FROM qf),
u AS (SELECT *, CAST(month(p) AS INTEGER) AS period FROM m UNION ALL SELECT *, CAST(quarter(p) AS INTEGER) FROM q)
SELECT grain, CAST(year(p) AS INTEGER) AS year, period, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN pr IS NULL OR pr = 0 THEN NULL ELSE (revenue - pr)::DOUBLE / pr::DOUBLE END AS growth_prev,
       CASE WHEN yr IS NULL OR yr = 0 THEN NULL ELSE (revenue - yr)::DOUBLE / yr::DOUBLE END AS growth_yoy
FROM u
