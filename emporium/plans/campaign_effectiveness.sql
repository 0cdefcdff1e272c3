WITH t AS (SELECT DISTINCT order_id, lower(trim(campaign)) AS campaign FROM campaign_orders WHERE trim(campaign) <> ''),
o AS (SELECT r.order_id, r.customer_unique_id, h.order_purchase_timestamp AS ts FROM order_rollup r
      JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers) h USING (order_id)),
l AS (SELECT customer_unique_id, max(ts) AS latest FROM o WHERE customer_unique_id IS NOT NULL GROUP BY 1),
f AS (SELECT o.order_id, coalesce(o.ts < l.latest, false) AS followed FROM o LEFT JOIN l USING (customer_unique_id))
SELECT t.campaign, CAST(count(*) AS BIGINT) AS orders, CAST(count(sc.score) AS BIGINT) AS scored_orders, avg(sc.score) AS avg_score,
       avg(CASE WHEN f.followed THEN 1.0 ELSE 0.0 END)::DOUBLE AS repeat_share
FROM t JOIN f USING (order_id) LEFT JOIN (SELECT order_id, avg(review_score::DOUBLE) AS score FROM (SELECT DISTINCT order_id, review_id, review_score FROM reviews) WHERE review_score IS NOT NULL GROUP BY 1) sc USING (order_id)
GROUP BY 1
