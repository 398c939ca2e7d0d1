SELECT make_timestamp(epoch_us(failed_at))::DATE AS failed_date, topic, failure_reason, count(*) AS n_letters,
       count(DISTINCT (partition, "offset")) AS n_messages, count(*) - count(raw_value) AS n_tombstones,
       coalesce(sum(strlen(raw_value)), 0)::BIGINT AS raw_bytes,
       make_timestamp(epoch_us(min(kafka_ts))) AS oldest_kafka_ts
FROM (SELECT DISTINCT * FROM stored_dead_letters) GROUP BY ALL
