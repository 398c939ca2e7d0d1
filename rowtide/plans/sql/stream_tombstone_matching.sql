WITH tombstones AS (
    SELECT DISTINCT topic, partition, "offset", make_timestamp(epoch_us(timestamp)) AS kafka_ts,
           CASE WHEN json_type(document, '$.payload.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(document, '$.payload.id') AS BIGINT) END AS id
    FROM (SELECT *, try_cast(decode(key) AS JSON) AS document FROM cdc_messages WHERE value IS NULL)
    SEMI JOIN declared USING (topic)
)
SELECT t.topic, t.partition, t."offset", t.id, d.id IS NOT NULL AS matched,
       d."offset" AS delete_offset, d.src_lsn AS delete_lsn
FROM tombstones t LEFT JOIN (SELECT * FROM changes WHERE cdc_op = 'd') d
  ON d.topic = t.topic AND d.partition = t.partition AND d.id = t.id AND d."offset" < t."offset"
 AND d.kafka_ts BETWEEN t.kafka_ts - INTERVAL 1 HOUR AND t.kafka_ts
QUALIFY row_number() OVER (PARTITION BY t.topic, t.partition, t."offset" ORDER BY d."offset" DESC) = 1
