-- One row per sales order with units, value, freight, delivery measures and the buyer's location.
WITH s AS (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')),
o AS (
  SELECT order_id, any_value(customer_id) AS customer_id, any_value(order_date) AS order_date,
         any_value(delivery_date) AS delivery_date, any_value(estimated_date) AS estimated_date,
         CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(price * quantity) AS DECIMAL(18,2)) AS items_value,
         CAST(sum(freight_value * quantity) AS DECIMAL(18,2)) AS freight,
         CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
  FROM s GROUP BY order_id
),
b AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state,
             lower(trim(regexp_replace(customer_city, '\s+', ' ', 'g'))) AS customer_city FROM buyers)
SELECT o.order_id, o.customer_id, b.customer_unique_id, b.customer_state, b.customer_city,
       o.order_date, o.delivery_date, o.estimated_date, o.units, o.items_value, o.freight, o.revenue,
       CAST(date_diff('day', o.order_date, o.delivery_date) AS INTEGER) AS delivery_days,
       CAST(date_diff('day', o.estimated_date, o.delivery_date) AS INTEGER) AS delivery_delay,
       CAST(date_diff('day', o.order_date, o.estimated_date) AS INTEGER) AS promised_days,
       date_diff('day', o.estimated_date, o.delivery_date) > 0 AS late
FROM o LEFT JOIN b USING (customer_id)
