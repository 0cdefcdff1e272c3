WITH t AS (SELECT seller_id, sum(revenue) AS revenue FROM (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')) GROUP BY 1),
m AS (SELECT seller_id, seller_state, lower(trim(regexp_replace(seller_city, '\s+', ' ', 'g'))) AS seller_city FROM merchants),
j AS (SELECT m.seller_state, m.seller_city, t.seller_id, CAST(t.revenue AS DECIMAL(18,2)) AS revenue FROM t JOIN m USING (seller_id))
SELECT * FROM j WHERE revenue = (SELECT max(revenue) FROM j j2 WHERE j2.seller_state = j.seller_state AND j2.seller_city = j.seller_city)
