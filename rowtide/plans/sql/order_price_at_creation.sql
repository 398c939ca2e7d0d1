WITH created AS (
    SELECT id AS order_id, src_lsn AS order_lsn, product_id
    FROM changes WHERE table_name = 'orders' AND cdc_op = 'c' AND src_lsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, src_lsn ORDER BY step DESC) = 1
),
versions AS (SELECT id, step, cdc_op, src_lsn, price, in_stock FROM changes WHERE table_name = 'products'),
chosen AS (
    SELECT created.*, max(step) FILTER (cdc_op = 'r' OR src_lsn <= order_lsn) AS step
    FROM created LEFT JOIN versions ON id = product_id GROUP BY ALL
)
SELECT order_id, order_lsn, product_id, v.src_lsn AS product_lsn, price, in_stock
FROM chosen LEFT JOIN (SELECT * FROM versions WHERE cdc_op <> 'd') v ON v.id = product_id AND v.step = chosen.step
