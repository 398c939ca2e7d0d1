SELECT topic, partition, "offset", make_timestamp(epoch_us(timestamp)) AS kafka_ts, octet_length(value) AS value_bytes
FROM cdc_messages LEFT JOIN topic_settings USING (topic)
WHERE retention_ms < 0
   OR epoch_us(timestamp) >= epoch_us(TIMESTAMP '2025-01-08') - coalesce(retention_ms, 604800000)::HUGEINT * 1000
