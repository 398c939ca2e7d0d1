SELECT topic, partition, "offset", kafka_ts, raw_value
FROM shop_events LEFT JOIN start_offsets USING (topic, partition)
WHERE coalesce(start_offset, -2) = -2 OR (start_offset <> -1 AND "offset" >= start_offset)
