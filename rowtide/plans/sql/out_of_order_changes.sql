SELECT *, max(src_lsn) OVER (PARTITION BY topic, partition, id ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_lsn
FROM (SELECT DISTINCT topic, partition, "offset", id, cdc_op, src_lsn
      FROM changes WHERE cdc_op <> 'r' AND src_lsn IS NOT NULL)
QUALIFY src_lsn < newer_lsn
