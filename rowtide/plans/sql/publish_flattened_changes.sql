SELECT change_id, seq, topic, id,
       CASE WHEN seq = 0 THEN left(images[CASE WHEN op = 'd' THEN 1 ELSE 2 END], -1) || ',' || substring(json_object(
           '__op', op, '__table', source.table, '__lsn', source.lsn, '__source_ts_ms', source.ts_ms,
           '__deleted', (op = 'd')::VARCHAR)::VARCHAR, 2) END AS payload
FROM published
