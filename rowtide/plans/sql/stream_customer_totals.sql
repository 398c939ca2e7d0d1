SELECT customer_id, count(*) AS n_orders, sum(quantity)::BIGINT AS total_quantity, sum(order_value) AS total_value
FROM live WHERE table_name = 'orders' GROUP BY customer_id
