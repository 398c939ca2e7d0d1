WITH updates AS (
    SELECT *, to_json(after) AS new_row, to_json(lag(after) OVER w) AS old_row
    FROM changes WHERE table_name = 'orders'
    WINDOW w AS (PARTITION BY id ORDER BY step) QUALIFY cdc_op = 'u' AND lag(cdc_op) OVER w <> 'd'
)
SELECT partition, "offset", id, src_lsn, column_name,
       json_extract_string(old_row, column_name) AS old_value, json_extract_string(new_row, column_name) AS new_value
FROM (SELECT *, unnest(typed_columns)[1] AS column_name FROM updates JOIN declared USING (table_name, topic))
WHERE old_value IS DISTINCT FROM new_value
