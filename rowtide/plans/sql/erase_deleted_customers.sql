WITH gone AS (SELECT id FROM changes WHERE table_name = 'customers' AND recency = 1 AND cdc_op = 'd')
SELECT partition, "offset", cdc_op, src_lsn, erased, CASE WHEN NOT erased THEN raw_value END AS raw_value
FROM (SELECT *, coalesce(before.id IN (FROM gone) OR after.id IN (FROM gone), false) AS erased
      FROM shop_events WHERE table_name = 'customers' AND NOT is_tombstone)
