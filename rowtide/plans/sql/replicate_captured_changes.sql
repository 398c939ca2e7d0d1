-- Leaves out _cdc_processed_at, the time of processing.
SELECT source.table AS table_name,
       unnest(json_transform(images[2], '{"id": "BIGINT", "customer_id": "BIGINT", "product_id": "BIGINT",
           "quantity": "INT", "total_price": "VARCHAR", "status": "VARCHAR", "created_at": "BIGINT",
           "updated_at": "BIGINT", "name": "VARCHAR", "email": "VARCHAR", "phone": "VARCHAR", "category": "VARCHAR",
           "price": "VARCHAR", "in_stock": "BOOLEAN"}')),
       CASE WHEN source.ts_ms BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(source.ts_ms * 1000) END AS _cdc_event_time,
       op AS _cdc_op, source.lsn AS _cdc_lsn
FROM (FROM published WHERE seq = 0
      QUALIFY row_number() OVER (PARTITION BY topic, id
                                 ORDER BY op <> 'r' DESC, source.lsn DESC NULLS LAST, change_id DESC) = 1)
WHERE op <> 'd'
