-- Row counts of the six published warehouse tables.
SELECT 'date_dim' AS table_name, CAST(date_diff('day', DATE '2016-01-01', DATE '2018-12-31') + 1 AS BIGINT) AS row_count
UNION ALL SELECT 'product_dim', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'customers_dim', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM buyers)
UNION ALL SELECT 'sellers_dim', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM merchants)
UNION ALL SELECT 'orders_dim', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_headers)
UNION ALL SELECT 'facttable', CAST(count(*) AS BIGINT) FROM fact_order_items
