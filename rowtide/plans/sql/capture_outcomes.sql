SELECT source.schema AS src_schema, source.table AS src_table,
       CASE WHEN (source.schema = 'public' AND source.table IN ('orders', 'customers', 'products')) IS NOT TRUE
                THEN 'not_included'
            WHEN (op IN ('c', 'u', 'r', 'd')) IS NOT TRUE THEN 'unknown_op'
            WHEN image IS NULL THEN 'missing_image'
            WHEN image.id IS NULL THEN 'null_key'
            ELSE 'published' END AS outcome,
       count(*) AS n_changes,
       count(*) FILTER (outcome = 'published') + count(*) FILTER (outcome = 'published' AND op = 'd') AS n_messages
FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM captured_changes)
GROUP BY src_schema, src_table, outcome
