SELECT o.id AS order_id, o.customer_id, o.product_id, o.quantity, o.total_price, o.status,
       c.name AS customer_name, c.email AS customer_email, p.name AS product_name, p.category, p.price AS current_price
FROM (SELECT * FROM live WHERE table_name = 'orders') o
LEFT JOIN (SELECT * FROM live WHERE table_name = 'customers') c ON c.id = o.customer_id
LEFT JOIN (SELECT * FROM live WHERE table_name = 'products') p ON p.id = o.product_id
