-- Leaves out failed_at, the time of processing.
SELECT topic, partition, "offset", kafka_ts, raw_value,
       CASE WHEN is_tombstone OR is_malformed THEN 'null_value_or_parse_error' ELSE failure_reason END AS failure_reason
FROM shop_events WHERE failure_reason IS NOT NULL
