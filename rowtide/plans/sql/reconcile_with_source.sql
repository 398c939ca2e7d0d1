WITH replica AS (
    SELECT table_name, id, to_json(after) AS replica_row FROM changes WHERE src_ts_ms < 1735689600000
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY step DESC) = 1 AND cdc_op <> 'd'
),
source_rows AS (SELECT table_name, id, to_json(wire_rows) AS source_row FROM wire_rows)
SELECT * FROM (
    SELECT table_name, id,
           CASE WHEN replica_row IS NULL THEN 'missing_in_replica' WHEN source_row IS NULL THEN 'missing_in_source'
                ELSE 'different' END AS finding,
           CASE WHEN finding = 'different' THEN array_to_string([
               c[1] FOR c IN typed_columns
               IF json_extract_string(replica_row, c[1]) IS DISTINCT FROM json_extract_string(source_row, c[1])], ',')
           END AS differing_columns
    FROM replica FULL JOIN source_rows USING (table_name, id) JOIN declared USING (table_name)
) WHERE finding <> 'different' OR differing_columns <> ''
