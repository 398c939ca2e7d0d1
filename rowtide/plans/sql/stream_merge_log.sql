WITH places AS (
    SELECT id, batch_id, _cdc_op,
           dense_rank() OVER (PARTITION BY id ORDER BY _cdc_op <> 'r', _cdc_lsn NULLS FIRST, "offset" NULLS LAST,
                              partition) AS place
    FROM (SELECT id, batch_id, _cdc_op, _cdc_lsn, "offset", partition FROM waiting
          UNION ALL BY NAME SELECT id, _cdc_op, _cdc_lsn FROM stored_orders)
),
steps AS (
    SELECT batch_id, max(best) OVER earlier AS was, greatest(best, was) AS now
    FROM (SELECT id, batch_id, max({place: place, is_live: _cdc_op <> 'd'}) AS best FROM places GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY id ORDER BY batch_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
effects AS (
    SELECT batch_id, count(*) FILTER (now.is_live AND was.is_live IS NOT TRUE) AS inserted,
           count(*) FILTER (now.is_live AND was.is_live AND now.place > was.place) AS updated,
           count(*) FILTER (NOT now.is_live AND was.is_live) AS deleted
    FROM steps GROUP BY ALL
)
SELECT batch_id, n_events, coalesce(upserts, 0) AS n_upserts, coalesce(delete_keys, 0) AS n_delete_keys,
       coalesce(inserted, 0) AS n_inserted, coalesce(updated, 0) AS n_updated, coalesce(deleted, 0) AS n_deleted,
       (SELECT count(*) FROM stored_orders) + (sum(n_inserted - n_deleted) OVER (ORDER BY batch_id))::BIGINT AS n_live
FROM (SELECT batch_id, count(*) AS n_events FROM order_changes GROUP BY ALL)
LEFT JOIN (SELECT batch_id, count(DISTINCT id) FILTER (cdc_op <> 'd') AS upserts,
                  count(DISTINCT id) FILTER (cdc_op = 'd') AS delete_keys
           FROM waiting GROUP BY ALL) USING (batch_id)
LEFT JOIN effects USING (batch_id)
