WITH p AS (SELECT order_id, seller_id, any_value(customer_id) AS customer_id FROM order_lines
           WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY 1, 2),
z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geo_points GROUP BY 1),
j AS (
  SELECT p.*, cz.lat AS clat, cz.lng AS clng, sz.lat AS slat, sz.lng AS slng
  FROM p LEFT JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM buyers) b USING (customer_id)
  LEFT JOIN merchants m USING (seller_id)
  LEFT JOIN z cz ON cz.zip = b.customer_zip_code_prefix LEFT JOIN z sz ON sz.zip = m.seller_zip_code_prefix
),
d AS (SELECT *, CASE WHEN clat IS NOT NULL AND slat IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(slat - clat) / 2), 2)
        + cos(radians(clat)) * cos(radians(slat)) * pow(sin(radians(slng - clng) / 2), 2)))) END AS km FROM j)
SELECT CAST(count(*) AS BIGINT) AS pairs, CAST(count(km) AS BIGINT) AS matched_pairs, CAST(count(*) - count(km) AS BIGINT) AS unmatched_pairs,
       avg(km) AS avg_km, max(km) AS max_km
FROM d
