SELECT id, customer_id, product_id, quantity, total_price, status, created_at, updated_at, delivery_date
FROM wire_rows WHERE table_name = 'orders'
