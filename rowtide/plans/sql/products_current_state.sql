-- Leaves out _cdc_processed_at, the time of processing.
SELECT id, name, category, price, in_stock, updated_at,
       _cdc_event_time, _cdc_op, _cdc_lsn
FROM live WHERE table_name = 'products'
