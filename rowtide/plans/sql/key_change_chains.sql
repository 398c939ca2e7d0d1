WITH RECURSIVE key_changes AS MATERIALIZED (
    SELECT src_lsn, min(id) FILTER (cdc_op = 'd') AS old_id, min(id) FILTER (cdc_op = 'c') AS new_id
    FROM changes WHERE table_name = 'customers' AND src_lsn IS NOT NULL GROUP BY src_lsn
    HAVING count(DISTINCT id) FILTER (cdc_op = 'd') = 1 AND count(DISTINCT id) FILTER (cdc_op = 'c') = 1
       AND old_id <> new_id
),
links AS MATERIALIZED (
    SELECT a.*, min(b.src_lsn) AS next_lsn
    FROM key_changes a LEFT JOIN key_changes b ON b.old_id = a.new_id AND b.src_lsn > a.src_lsn GROUP BY ALL
),
walk AS (
    SELECT src_lsn, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, next_lsn FROM links
    UNION ALL
    SELECT walk.src_lsn, walk.old_id, walk.new_id, links.new_id, hops + 1, links.next_lsn
    FROM walk JOIN links ON links.src_lsn = walk.next_lsn
)
SELECT src_lsn, old_id, new_id, final_id, hops FROM walk WHERE next_lsn IS NULL
