SELECT table_name, id, cdc_op, src_lsn, count(DISTINCT (partition, "offset")) AS n_deliveries,
       min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen,
       cdc_op <> 'd' AND count(DISTINCT declared_values) > 1 AS conflicting
FROM (SELECT *, [json_extract_string(to_json(image), c[1]) FOR c IN typed_columns] AS declared_values
      FROM changes JOIN declared USING (table_name, topic) WHERE src_lsn IS NOT NULL)
GROUP BY table_name, id, cdc_op, src_lsn HAVING n_deliveries > 1
