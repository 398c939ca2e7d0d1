SELECT table_name, id, cdc_op, src_lsn, cdc_ts_ms, partition, "offset"
FROM changes WHERE cdc_op <> 'd'
QUALIFY row_number() OVER (PARTITION BY table_name, id
                           ORDER BY src_lsn DESC NULLS LAST, "offset" DESC, partition DESC) = 1
