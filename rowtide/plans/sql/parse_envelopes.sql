SELECT partition, "offset", is_tombstone, is_malformed, cdc_op, op_label, src_lsn, src_tx_id, event_time,
       before.id AS before_id, before.name AS before_name, before.email AS before_email,
       before.phone AS before_phone, before.created_at AS before_created_at,
       after.id AS after_id, after.name AS after_name, after.email AS after_email,
       after.phone AS after_phone, after.created_at AS after_created_at
FROM shop_events WHERE table_name = 'customers'
