SELECT * REPLACE (make_timestamp(epoch_us(kafka_ts)) AS kafka_ts, make_timestamp(epoch_us(failed_at)) AS failed_at)
FROM stored_dead_letters WHERE epoch_us(failed_at) >= epoch_us(TIMESTAMP '2024-11-09')
