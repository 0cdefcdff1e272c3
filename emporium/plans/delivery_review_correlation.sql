WITH o AS (SELECT r.*, sc.score FROM order_rollup r JOIN (SELECT order_id, avg(review_score::DOUBLE) AS score FROM (SELECT DISTINCT order_id, review_id, review_score FROM reviews) WHERE review_score IS NOT NULL GROUP BY 1) sc USING (order_id) WHERE r.delivery_date IS NOT NULL),
s AS (SELECT count(*) AS n, covar_samp(delivery_days::DOUBLE, score) AS cds, stddev_samp(delivery_days::DOUBLE) AS sd,
             covar_samp(delivery_delay::DOUBLE, score) AS cls, stddev_samp(delivery_delay::DOUBLE) AS sl, stddev_samp(score) AS ss FROM o)
SELECT CAST(n AS BIGINT) AS orders,
       CASE WHEN n < 2 OR sd = 0 OR ss = 0 THEN NULL ELSE cds / (sd * ss) END AS corr_days_score,
       CASE WHEN n < 2 OR sl = 0 OR ss = 0 THEN NULL ELSE cls / (sl * ss) END AS corr_delay_score
FROM s
