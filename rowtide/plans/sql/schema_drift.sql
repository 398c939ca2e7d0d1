WITH images AS (
    SELECT DISTINCT table_name, partition, "offset", kafka_ts,
           json_extract(try_cast(raw_value AS JSON), '$.payload.after') AS after
    FROM shop_events
),
contents AS (
    SELECT *, json_type(after, '$."' || column_name || '"') AS kind,
           json_extract_string(after, '$."' || column_name || '"') AS content,
           [c[2] FOR c IN typed_columns IF c[1] = column_name][1] AS declared_type
    FROM (SELECT *, unnest(json_keys(after)) AS column_name FROM images WHERE json_type(after) = 'OBJECT')
    JOIN declared USING (table_name)
)
SELECT table_name, column_name, CASE WHEN declared_type IS NULL THEN 'undeclared' ELSE 'wrong_type' END AS finding,
       count(*) AS n_messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM contents
WHERE declared_type IS NULL OR kind <> 'NULL' AND CASE declared_type
    WHEN 'boolean' THEN kind <> 'BOOLEAN'
    WHEN 'bigint' THEN kind NOT IN ('BIGINT', 'UBIGINT') OR try_cast(content AS BIGINT) IS NULL
    WHEN 'int' THEN kind NOT IN ('BIGINT', 'UBIGINT') OR try_cast(content AS INT) IS NULL
END
GROUP BY ALL
