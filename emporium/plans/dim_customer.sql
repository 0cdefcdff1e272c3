SELECT DISTINCT * FROM buyers
