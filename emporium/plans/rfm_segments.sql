WITH o AS (SELECT * FROM order_rollup WHERE customer_unique_id IS NOT NULL),
a AS (SELECT max(order_date) + INTERVAL 1 DAY AS as_of FROM o),
m AS (
  SELECT customer_unique_id, CAST(date_diff('day', max(order_date), CAST(any_value(a.as_of) AS DATE)) AS INTEGER) AS recency,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(revenue) AS DECIMAL(18,2)) AS monetary
  FROM o, a GROUP BY 1
),
c AS (
  SELECT quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_cont(frequency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fc,
         quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS mc FROM m
),
s AS (
  SELECT m.*,
         CAST(5 - len(list_filter(c.rc, lambda x: x < m.recency::DOUBLE)) AS INTEGER) AS r,
         CAST(1 + len(list_filter(c.fc, lambda x: x < m.frequency::DOUBLE)) AS INTEGER) AS f,
         CAST(1 + len(list_filter(c.mc, lambda x: x < m.monetary::DOUBLE)) AS INTEGER) AS m
  FROM m, c
)
SELECT customer_unique_id, recency, frequency, monetary, r, f, m,
       CASE WHEN r >= 4 AND f >= 4 THEN 'champion' WHEN r <= 2 AND f >= 4 THEN 'at_risk'
            WHEN r >= 4 THEN 'recent' WHEN r <= 2 THEN 'lapsed' ELSE 'regular' END AS segment
FROM s
