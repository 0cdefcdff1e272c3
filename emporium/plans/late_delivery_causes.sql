WITH l AS (SELECT order_id, seller_id, max(shipping_limit_date) AS shipping_limit FROM order_units GROUP BY ALL),
h AS (SELECT DISTINCT order_id, order_delivered_carrier_date AS sent, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
      FROM order_headers WHERE order_status NOT IN ('canceled', 'unavailable')
        AND order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL),
c AS (
  SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE sent > shipping_limit) AS missed_limit, count(*) FILTER (WHERE late) AS late_orders,
         count(*) FILTER (WHERE late AND sent > shipping_limit) AS late_by_seller
  FROM l JOIN h USING (order_id) GROUP BY seller_id
)
SELECT *, late_orders - late_by_seller AS late_by_transport, late_by_seller::DOUBLE / nullif(late_orders, 0) AS seller_share FROM c
