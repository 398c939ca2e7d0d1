SELECT cdc_op, src_lsn, id, customer_id, product_id, quantity, total_price, status, created_at, updated_at
FROM changes WHERE table_name = 'orders' AND cdc_op <> 'd'
UNION BY NAME
SELECT cdc_op, src_lsn, id FROM changes WHERE table_name = 'orders' AND cdc_op = 'd'
