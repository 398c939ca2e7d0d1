-- Leaves out processed_at, the time of processing.
SELECT topic, partition, "offset", kafka_ts, raw_value, is_tombstone, cdc_op, cdc_ts_ms, src_db, src_table, src_lsn,
       src_tx_id, tx_id, event_time, op_label,
       year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day
FROM shop_events WHERE NOT is_tombstone
