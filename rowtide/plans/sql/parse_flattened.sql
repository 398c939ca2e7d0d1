SELECT partition, "offset", is_tombstone, is_malformed, cdc_op, src_table, src_lsn, event_time,
       before.id AS before_id, before.name AS before_name, before.category AS before_category,
       before.price AS before_price, before.in_stock AS before_in_stock, before.updated_at AS before_updated_at,
       after.id AS after_id, after.name AS after_name, after.category AS after_category,
       after.price AS after_price, after.in_stock AS after_in_stock, after.updated_at AS after_updated_at
FROM all_events WHERE origin = 'kiosk' AND table_name = 'products'
