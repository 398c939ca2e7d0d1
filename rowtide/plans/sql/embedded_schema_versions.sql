WITH embedded AS (
    SELECT DISTINCT topic, partition, "offset", make_timestamp(epoch_us(timestamp)) AS kafka_ts,
           json_extract(try_cast(decode(value) AS JSON), '$.schema.fields') AS entries
    FROM flat_messages
)
SELECT topic,
       coalesce(array_to_string([
           json_extract_string(e, '$.field') || ':' || json_extract_string(e, '$.type')
           FOR e IN json_extract(entries, '$[*]')
           IF json_type(e, '$.field') = 'VARCHAR' AND json_type(e, '$.type') = 'VARCHAR'
              AND NOT starts_with(json_extract_string(e, '$.field'), '__')], ','), '') AS row_schema,
       count(*) AS n_messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM embedded WHERE json_type(entries) = 'ARRAY' GROUP BY topic, row_schema
