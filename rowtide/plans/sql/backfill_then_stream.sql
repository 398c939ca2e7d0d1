SELECT id, name, email, phone, created_at, _cdc_op, _cdc_lsn,
       CASE WHEN start_offset = -1 OR (start_offset <> -2 AND "offset" < start_offset) THEN 'backfill'
            ELSE 'stream' END AS loaded_by
FROM live LEFT JOIN start_offsets USING (topic, partition) WHERE table_name = 'customers'
