WITH s AS (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')),
b AS (SELECT min(order_date) AS d0, max(order_date) AS d1 FROM s),
w AS (
  SELECT CAST(d0 + INTERVAL ((7 - (isodow(d0) - 1)) % 7) DAY AS DATE) AS first_week,
         CAST(d1 - INTERVAL (isodow(d1) - 1) DAY AS DATE) AS lw, d1 FROM b
),
w2 AS (SELECT first_week, CASE WHEN lw + INTERVAL 6 DAY > d1 THEN CAST(lw - INTERVAL 7 DAY AS DATE) ELSE lw END AS last_week FROM w),
n AS (SELECT first_week, CAST(date_diff('day', first_week, last_week) / 7 + 1 AS INTEGER) AS n_full FROM w2),
weeks AS (SELECT CAST(i AS INTEGER) AS t, CAST(first_week + INTERVAL (7 * i) DAY AS DATE) AS week_start, n_full
          FROM n, range(0, n_full + 8) r(i)),
rev AS (SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, sum(revenue) AS revenue FROM s GROUP BY 1),
ser AS (SELECT weeks.*, CASE WHEN t < n_full THEN CAST(coalesce(rev.revenue, 0) AS DECIMAL(18,2)) END AS actual
        FROM weeks LEFT JOIN rev USING (week_start)),
fit AS (SELECT regr_slope(actual::DOUBLE, t::DOUBLE) AS b, regr_intercept(actual::DOUBLE, t::DOUBLE) AS a
        FROM ser WHERE t < n_full - 8)
SELECT week_start, CASE WHEN t < n_full THEN 'holdout' ELSE 'future' END AS kind, t, actual,
       fit.a + fit.b * t AS forecast, abs(actual::DOUBLE - (fit.a + fit.b * t)) AS abs_error
FROM ser, fit WHERE t >= n_full - 8
