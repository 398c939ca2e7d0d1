SELECT unnest(['parquet', 'orc', 'json']) AS format, *
FROM (SELECT year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day,
             count(*) AS n_rows, sum(strlen(raw_value))::BIGINT AS raw_bytes, max(src_lsn) AS max_lsn,
             max(kafka_ts) AS last_kafka_ts
      FROM shop_events WHERE table_name = 'customers' AND NOT is_tombstone GROUP BY ALL)
