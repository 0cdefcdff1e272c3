SELECT DISTINCT * FROM merchants
