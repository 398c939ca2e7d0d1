WITH remaining AS (
    SELECT *, CASE WHEN cdc_op = 'd' THEN [] ELSE [name, email, phone, created_at::VARCHAR] END AS content
    FROM changes WHERE table_name = 'customers'
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY step)
)
SELECT id, count(*) FILTER (cdc_op <> 'd') OVER w AS version, name, email, phone, created_at,
       src_lsn AS valid_from_lsn, src_ts_ms AS valid_from_ms, lead(src_lsn) OVER w AS valid_to_lsn,
       lead(src_ts_ms) OVER w AS valid_to_ms, lead(step) OVER w IS NULL AS is_current
FROM remaining WINDOW w AS (PARTITION BY id ORDER BY step) QUALIFY cdc_op <> 'd'
