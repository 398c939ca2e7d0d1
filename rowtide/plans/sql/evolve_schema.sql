-- Leaves out _cdc_processed_at, the time of processing.
SELECT id, customer_id, product_id, quantity, total_price, status, created_at, updated_at, delivery_date,
       _cdc_event_time, _cdc_op, _cdc_lsn
FROM merged_orders
