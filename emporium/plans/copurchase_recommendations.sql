WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
cnt AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_id, y.product_id AS other_product_id, count(*) AS support
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2
),
s AS (
  SELECT p.product_id, p.other_product_id, p.support, ca.c AS count_a, cb.c AS count_b,
         row_number() OVER (PARTITION BY p.product_id ORDER BY p.support DESC, cb.c ASC, p.other_product_id ASC) AS position
  FROM pairs p JOIN cnt ca ON ca.product_id = p.product_id JOIN cnt cb ON cb.product_id = p.other_product_id
)
SELECT product_id, CAST(position AS INTEGER) AS position, other_product_id, CAST(support AS BIGINT) AS support,
       support::DOUBLE / count_a AS confidence, (support::DOUBLE / count_a) / (count_b::DOUBLE / n.n) AS lift
FROM s, n WHERE position <= 5
