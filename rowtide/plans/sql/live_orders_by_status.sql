SELECT status, count(*) AS n_orders, count(order_value) AS n_priced, sum(order_value) AS total_value
FROM live WHERE table_name = 'orders' GROUP BY status
