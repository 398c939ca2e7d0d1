WITH starts AS (
    SELECT *, CASE WHEN cdc_op = 'd' THEN [] ELSE [price] END AS content
    FROM changes WHERE table_name = 'products'
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY step)
)
SELECT id, count(*) FILTER (cdc_op <> 'd') OVER w AS period, price, src_lsn AS valid_from_lsn,
       lead(src_lsn) OVER w AS valid_to_lsn, lead(step) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY id ORDER BY step) QUALIFY cdc_op <> 'd'
