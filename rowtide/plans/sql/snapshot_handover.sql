WITH streamed AS (
    SELECT * FROM changes WHERE table_name = 'orders' AND cdc_op <> 'r' AND src_ts_ms >= 1735689600000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1
)
SELECT id, customer_id, product_id, quantity, total_price, status, created_at, updated_at,
       cdc_op AS _cdc_op, src_lsn AS _cdc_lsn
FROM streamed WHERE cdc_op <> 'd'
UNION ALL
SELECT id, customer_id, product_id, quantity, total_price, status, created_at, updated_at, 'r', 10000000000000
FROM wire_rows ANTI JOIN streamed USING (id) WHERE table_name = 'orders'
