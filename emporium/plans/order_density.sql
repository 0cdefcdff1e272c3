WITH z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geo_points GROUP BY 1),
o AS (SELECT r.order_id, r.revenue, z.lat, z.lng FROM order_rollup r
      JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM buyers) b USING (customer_id)
      JOIN z ON z.zip = b.customer_zip_code_prefix),
c AS (SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lng) AS INTEGER) AS cell_lng, count(*) AS orders, sum(revenue) AS revenue
      FROM o GROUP BY 1, 2)
SELECT cell_lat, cell_lng, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(rank() OVER (ORDER BY orders DESC) AS INTEGER) AS density_rank
FROM c
