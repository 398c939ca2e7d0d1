-- Leaves out _cdc_processed_at, the time of processing.
SELECT id, name, email, phone, created_at,
       _cdc_event_time, _cdc_op, _cdc_lsn
FROM live WHERE table_name = 'customers'
