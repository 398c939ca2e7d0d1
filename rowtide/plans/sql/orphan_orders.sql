WITH links AS (
    SELECT id AS order_id, unnest(['customers', 'products']) AS ref_table, unnest([customer_id, product_id]) AS ref_id
    FROM live WHERE table_name = 'orders'
)
SELECT order_id, ref_table, ref_id, CASE WHEN cdc_op = 'd' THEN 'deleted' ELSE 'never_seen' END AS reason
FROM links LEFT JOIN (SELECT * FROM changes WHERE recency = 1) ON table_name = ref_table AND id = ref_id
WHERE ref_id IS NOT NULL AND (cdc_op IS NULL OR cdc_op = 'd')
