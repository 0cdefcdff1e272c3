WITH os AS (SELECT order_id, seller_id, any_value(customer_id) AS customer_id, any_value(delivery_delay) AS delivery_delay,
                   sum(revenue) AS revenue FROM (SELECT * FROM order_lines WHERE order_status NOT IN ('canceled', 'unavailable')) WHERE delivery_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT os.seller_id, b.customer_state, sum(os.revenue) AS revenue, count(*) AS orders, avg(os.delivery_delay::DOUBLE) AS avg_delay
      FROM os JOIN (SELECT DISTINCT customer_id, customer_state FROM buyers) b USING (customer_id) GROUP BY 1, 2),
c AS (SELECT quantile_cont(revenue::DOUBLE, 0.75) AS rc, quantile_cont(avg_delay, 0.75) AS dc FROM p)
SELECT seller_id, customer_state, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(orders AS BIGINT) AS orders, avg_delay
FROM p, c WHERE revenue::DOUBLE >= c.rc AND avg_delay >= c.dc
