SELECT batch_id, count(*) AS n_events, count(DISTINCT after.id) FILTER (cdc_op IN ('c', 'u', 'r')) AS n_upserts,
       count(DISTINCT before.id) FILTER (cdc_op = 'd') AS n_delete_keys
FROM order_changes GROUP BY ALL
