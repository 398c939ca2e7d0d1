-- Leaves out _cdc_processed_at, the time of processing.
WITH upserts AS (
    SELECT * FROM waiting WHERE cdc_op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_lsn DESC NULLS LAST, "offset" DESC, partition DESC) = 1
)
SELECT id, customer_id, product_id, quantity, total_price, status, created_at, updated_at,
       _cdc_event_time, _cdc_op, _cdc_lsn
FROM (SELECT * FROM kept_orders ANTI JOIN upserts USING (id) UNION ALL BY NAME SELECT * FROM upserts)
