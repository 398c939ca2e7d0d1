SELECT id, customer_id, product_id, quantity, total_price, status, created_at, updated_at,
       _cdc_event_time, _cdc_op, _cdc_lsn, make_timestamp(epoch_us(_cdc_processed_at)) AS _cdc_processed_at
FROM kept_orders WHERE id NOT IN (SELECT id FROM waiting WHERE cdc_op = 'd')
