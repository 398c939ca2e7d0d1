SELECT topic, partition, min("offset") AS next_offset, count(*) AS n_waiting,
       sum(coalesce(octet_length(value), 0))::BIGINT AS waiting_bytes,
       make_timestamp(epoch_us(min(timestamp))) AS oldest_waiting,
       count(*) FILTER (coalesce(retention_ms, 604800000)
                        BETWEEN 0 AND epoch_ms(TIMESTAMP '2025-01-08') - epoch_ms(timestamp) - 1) AS n_past_retention
FROM (SELECT DISTINCT * FROM cdc_messages)
SEMI JOIN declared USING (topic)
LEFT JOIN start_offsets USING (topic, partition)
LEFT JOIN topic_settings USING (topic)
WHERE coalesce(start_offset, -2) = -2 OR (start_offset <> -1 AND "offset" >= start_offset)
GROUP BY ALL
