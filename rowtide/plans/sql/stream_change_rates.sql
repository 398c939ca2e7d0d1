SELECT table_name, time_bucket(INTERVAL 5 MINUTE, kafka_ts) AS window_start,
       count(*) FILTER (failure_reason IS NULL AND cdc_op = 'c') AS n_inserts,
       count(*) FILTER (failure_reason IS NULL AND cdc_op = 'u') AS n_updates,
       count(*) FILTER (failure_reason IS NULL AND cdc_op = 'd') AS n_deletes,
       count(*) FILTER (failure_reason IS NULL AND cdc_op = 'r') AS n_snapshots,
       count(*) FILTER (is_tombstone) AS n_tombstones, count(*) FILTER (failure_reason <> 'tombstone') AS n_rejected
FROM shop_events GROUP BY ALL
