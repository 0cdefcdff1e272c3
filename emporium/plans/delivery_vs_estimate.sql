SELECT CAST(count(*) AS BIGINT) AS delivered_orders, avg(delivery_days::DOUBLE) AS avg_delivery_days,
       avg(promised_days::DOUBLE) AS avg_promised_days, avg(delivery_delay::DOUBLE) AS avg_gap_days
FROM order_rollup WHERE delivery_date IS NOT NULL
