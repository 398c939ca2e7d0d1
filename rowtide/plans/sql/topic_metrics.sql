SELECT topic, partition, count(*) AS n_messages, count(*) - count(value) AS n_tombstones,
       sum(copies - 1)::BIGINT AS n_repeats, sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
       max(coalesce(octet_length(value), 0)) AS max_value_bytes, min("offset") AS min_offset,
       max("offset") AS max_offset, make_timestamp(epoch_us(max(timestamp))) AS last_timestamp
FROM (SELECT *, count(*) AS copies FROM cdc_messages GROUP BY ALL) GROUP BY ALL
