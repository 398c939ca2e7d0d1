SELECT topic, partition, "offset", CASE WHEN failure_reason IS NULL THEN wire ELSE 'still_dead' END AS outcome,
       CASE WHEN failure_reason IS NULL THEN image.id END AS id,
       CASE WHEN failure_reason IS NULL THEN cdc_op END AS cdc_op,
       CASE WHEN failure_reason IS NULL THEN src_lsn END AS src_lsn
FROM (SELECT * FROM all_events SEMI JOIN declared USING (table_name) WHERE origin = 'depot'
      UNION ALL BY NAME
      SELECT topic, partition, "offset", failure_reason FROM stored_dead_letters)
QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY failure_reason IS NOT NULL, wire) = 1
