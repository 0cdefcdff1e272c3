SELECT DISTINCT * FROM order_headers
