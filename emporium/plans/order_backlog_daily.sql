WITH o AS (
  SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS bought, order_approved_at::DATE AS approved,
         order_delivered_carrier_date::DATE AS sent, order_delivered_customer_date::DATE AS received, order_estimated_delivery_date::DATE AS due
  FROM order_headers
  WHERE order_status NOT IN ('canceled', 'unavailable') AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
),
d AS (SELECT unnest(generate_series((SELECT min(bought) FROM o), (SELECT max(bought) FROM o), INTERVAL 1 DAY))::DATE AS day),
g AS (SELECT day, stage FROM d CROSS JOIN (VALUES ('placed'), ('approved'), ('in_transit')) s(stage)),
c AS (
  SELECT day, CASE WHEN sent <= day THEN 'in_transit' WHEN approved <= day THEN 'approved' ELSE 'placed' END AS stage,
         count(*) AS open_orders, count(*) FILTER (WHERE due < day) AS overdue_orders
  FROM d JOIN o ON bought <= day AND (received IS NULL OR received > day) GROUP BY ALL
)
SELECT day, stage, coalesce(open_orders, 0) AS open_orders, coalesce(overdue_orders, 0) AS overdue_orders FROM g LEFT JOIN c USING (day, stage)
