SELECT partition, "offset", is_tombstone, image.id, image.customer_id, image.product_id, image.quantity,
       image.total_price, image.status, image.created_at, image.updated_at, cdc_op AS __op, src_table AS __table,
       src_lsn AS __lsn, src_ts_ms AS __source_ts_ms, (cdc_op = 'd')::VARCHAR AS __deleted
FROM shop_events WHERE table_name = 'orders' AND (failure_reason IS NULL OR is_tombstone)
