SELECT topic, id, 'r' AS cdc_op, 1735689600000 AS cdc_ts_ms, table_name AS src_table, 10000000000000 AS src_lsn,
       CASE table_name
           WHEN 'orders' THEN to_json(struct_pack(
               id, customer_id, product_id, quantity, total_price, status, created_at, updated_at))
           WHEN 'customers' THEN to_json(struct_pack(id, name, email, phone, created_at))
           ELSE to_json(struct_pack(id, name, category, price, in_stock, updated_at))
       END::VARCHAR AS after_json
FROM wire_rows JOIN declared USING (table_name)
