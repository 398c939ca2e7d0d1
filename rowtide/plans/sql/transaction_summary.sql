WITH per_table AS (
    SELECT src_tx_id, count(DISTINCT (id, src_lsn)) FILTER (cdc_op = 'c') AS inserts,
           count(DISTINCT (id, src_lsn)) FILTER (cdc_op = 'u') AS updates,
           count(DISTINCT (id, src_lsn)) FILTER (cdc_op = 'd') AS deletes,
           min(src_lsn) AS low, max(src_lsn) AS high, max(src_ts_ms) AS committed,
           coalesce(max(tx_table_order) FILTER (tx_table_order > 0), 0)
               - count(DISTINCT tx_table_order) FILTER (tx_table_order > 0) AS missing
    FROM changes WHERE cdc_op <> 'r' AND src_tx_id IS NOT NULL GROUP BY src_tx_id, table_name
)
SELECT src_tx_id, sum(inserts)::BIGINT AS n_inserts, sum(updates)::BIGINT AS n_updates,
       sum(deletes)::BIGINT AS n_deletes, count(*) AS n_tables, min(low) AS first_lsn, max(high) AS last_lsn,
       max(committed) AS commit_ms, sum(missing)::BIGINT AS n_missing
FROM per_table GROUP BY src_tx_id
