WITH customers AS (SELECT * FROM all_changes WHERE origin = 'kiosk' AND table_name = 'customers'),
known AS (
    SELECT * FROM customers WHERE cdc_op <> 'd' QUALIFY row_number() OVER (PARTITION BY id ORDER BY step DESC) = 1
)
SELECT id, known.name, known.email, known.phone, known.created_at,
       latest.cdc_op = 'd' AS is_deleted, latest.cdc_op AS _cdc_op, latest.src_lsn AS _cdc_lsn
FROM customers latest LEFT JOIN known USING (id) WHERE latest.recency = 1
