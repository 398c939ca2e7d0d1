SELECT id, customer_id, product_id, quantity, total_price, status, created_at, updated_at,
       cdc_op AS _cdc_op, src_lsn AS _cdc_lsn, src_ts_ms AS commit_ms
FROM changes WHERE table_name = 'orders' AND src_ts_ms <= 1735862400000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1 AND cdc_op <> 'd'
