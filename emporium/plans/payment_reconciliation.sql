WITH u AS (
  SELECT order_id, sum(price + freight_value) AS billed
  FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_units) GROUP BY 1
),
p AS (
  SELECT order_id, sum(payment_value) AS paid
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM payments) GROUP BY 1
),
h AS (SELECT DISTINCT order_id, order_status, TRUE AS known FROM order_headers),
j AS (SELECT * FROM h FULL JOIN u USING (order_id) FULL JOIN p USING (order_id))
SELECT order_id, order_status, CAST(coalesce(billed, 0) AS DECIMAL(18,2)) AS billed, CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(paid, 0) - coalesce(billed, 0) AS DECIMAL(18,2)) AS difference,
       CASE WHEN known IS NULL THEN 'unknown_order' WHEN billed IS NULL THEN 'no_units' WHEN paid IS NULL THEN 'unpaid'
            WHEN paid < billed THEN 'short' WHEN paid > billed THEN 'over' ELSE 'matched' END AS outcome
FROM j
