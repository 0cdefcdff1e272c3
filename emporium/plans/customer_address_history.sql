WITH h AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS t FROM order_headers),
b AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip, customer_state AS state,
             lower(trim(regexp_replace(customer_city, '\s+', ' ', 'g'))) AS city FROM buyers),
o AS (
  SELECT *, lag(struct_pack(zip, city, state)) OVER w IS DISTINCT FROM struct_pack(zip, city, state) AS moved
  FROM h JOIN b USING (customer_id) WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t, order_id)
),
v AS (SELECT *, sum(moved::INT) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS version FROM o),
s AS (
  SELECT customer_unique_id, CAST(version AS INTEGER) AS version, any_value(zip) AS customer_zip_code_prefix,
         any_value(city) AS customer_city, any_value(state) AS customer_state, min(t) AS valid_from, count(*) AS orders
  FROM v GROUP BY ALL
),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to FROM s)
SELECT customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state, valid_from, valid_to,
       valid_to IS NULL AS is_current, orders FROM n
