WITH h AS (SELECT DISTINCT order_id, order_purchase_timestamp AS t, order_delivered_customer_date AS delivered FROM order_headers),
s AS (
  SELECT order_id, seller_id, sum(revenue) AS revenue, any_value(delivery_delay) > 0 AS late FROM order_lines
  WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY ALL
),
p AS (SELECT * FROM s JOIN h USING (order_id)),
m AS (SELECT order_id, seller_id, t FROM p QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revenue DESC, seller_id) = 1),
b AS (SELECT r.order_id, r.customer_unique_id AS person, r.order_date, h.t FROM order_rollup r JOIN h USING (order_id) WHERE r.customer_unique_id IS NOT NULL),
e AS (
  SELECT a.order_id, count(o.order_id) AS person_orders, date_diff('day', max(o.order_date), any_value(a.order_date)) AS days_since_last
  FROM b a LEFT JOIN b o ON o.person = a.person AND o.t < a.t GROUP BY a.order_id
),
d AS (
  SELECT m.order_id, count(p.order_id) AS seller_deliveries, avg(p.late::INT::DOUBLE) AS seller_late_share
  FROM m LEFT JOIN p ON p.seller_id = m.seller_id AND p.order_id <> m.order_id AND p.delivered < m.t GROUP BY m.order_id
),
v AS (
  SELECT DISTINCT r.review_id, r.order_id, r.review_score, r.review_answer_timestamp AS answered, s.seller_id
  FROM reviews r JOIN s USING (order_id) WHERE r.review_score IS NOT NULL
),
w AS (
  SELECT m.order_id, count(v.order_id) AS seller_reviews, avg(v.review_score::DOUBLE) AS seller_avg_score
  FROM m LEFT JOIN v ON v.seller_id = m.seller_id AND v.order_id <> m.order_id AND v.answered < m.t GROUP BY m.order_id
)
SELECT m.order_id, m.seller_id, e.person_orders, CAST(e.days_since_last AS INTEGER) AS days_since_last,
       d.seller_deliveries, d.seller_late_share, w.seller_reviews, w.seller_avg_score
FROM m JOIN d USING (order_id) JOIN w USING (order_id) LEFT JOIN e USING (order_id)
