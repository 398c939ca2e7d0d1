WITH states AS (
    SELECT moment, id,
           struct_pack(id, customer_id, product_id, quantity, total_price, status, created_at, updated_at) AS r
    FROM (SELECT *, unnest([1735776000000, 1736035200000]) AS moment FROM changes WHERE table_name = 'orders')
    WHERE src_ts_ms <= moment
    QUALIFY row_number() OVER (PARTITION BY moment, id ORDER BY step DESC) = 1 AND cdc_op <> 'd'
)
SELECT CASE WHEN earlier.r IS NULL THEN 'INSERT' WHEN later.r IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       unnest(coalesce(later.r, earlier.r))
FROM (SELECT * FROM states WHERE moment = 1735776000000) earlier
FULL JOIN (SELECT * FROM states WHERE moment = 1736035200000) later USING (id)
WHERE earlier.r IS DISTINCT FROM later.r
