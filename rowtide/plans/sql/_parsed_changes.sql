WITH
declarations(table_name, topic, key_columns, typed_columns) AS (VALUES
    ('orders', 'dbserver1.public.orders', ['id'],
     [['id', 'bigint'], ['customer_id', 'bigint'], ['product_id', 'bigint'], ['quantity', 'int'],
      ['total_price', 'string'], ['status', 'string'], ['created_at', 'bigint'], ['updated_at', 'bigint']]),
    ('customers', 'dbserver1.public.customers', ['id'],
     [['id', 'bigint'], ['name', 'string'], ['email', 'string'], ['phone', 'string'], ['created_at', 'bigint']]),
    ('products', 'dbserver1.public.products', ['id'],
     [['id', 'bigint'], ['name', 'string'], ['category', 'string'], ['price', 'string'], ['in_stock', 'boolean'],
      ['updated_at', 'bigint']]),
    ('wider_products', 'dbserver1.public.products', ['id'],
     [['id', 'bigint'], ['in_stock', 'boolean'], ['updated_at', 'bigint'], ['weight_grams', 'int']]),
    ('stock_levels', 'dbserver1.inventory.stock_levels', ['warehouse', 'product_id'],
     [['warehouse', 'string'], ['product_id', 'bigint'], ['on_hand', 'int'], ['updated_at', 'bigint']])
),
declared AS (SELECT * FROM declarations WHERE table_name IN ('orders', 'customers', 'products')),

texts AS NOT MATERIALIZED (
    SELECT 'shop' AS origin, 'envelope' AS wire, topic, partition, "offset",
           make_timestamp(epoch_us(timestamp)) AS kafka_ts, decode(value) AS raw_value
    FROM cdc_messages
    UNION ALL
    SELECT 'kiosk', 'flattened', topic, partition, "offset", make_timestamp(epoch_us(timestamp)), decode(value)
    FROM flat_messages
    UNION ALL
    SELECT 'depot', unnest(['envelope', 'flattened']), topic, partition, "offset",
           make_timestamp(epoch_us(kafka_ts)), raw_value
    FROM (SELECT * FROM stored_dead_letters
          QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY failed_at DESC) = 1)
),
typed_paths AS NOT MATERIALIZED (
    SELECT *, try_cast(raw_value AS JSON) AS document,
           [['$.payload', 'object']] || CASE wire
               WHEN 'envelope' THEN
                   [['$.payload.before.' || c[1], c[2]] FOR c IN typed_columns]
                   || [['$.payload.after.' || c[1], c[2]] FOR c IN typed_columns]
                   || [['$.payload.' || m, 'object'] FOR m IN ['before', 'after', 'source', 'transaction']]
                   || [['$.payload.' || m, 'bigint'] FOR m IN ['ts_ms', 'source.ts_ms', 'source.txId', 'source.lsn',
                           'transaction.total_order', 'transaction.data_collection_order']]
               ELSE [['$.payload.' || c[1], c[2]] FOR c IN typed_columns]
                   || [['$.payload.__lsn', 'bigint'], ['$.payload.__source_ts_ms', 'bigint']]
           END AS paths
    FROM texts JOIN declarations USING (topic)
),
payloads AS NOT MATERIALIZED (
    SELECT *, raw_value IS NULL AS is_tombstone,
           raw_value IS NOT NULL AND (json_type(document) IS DISTINCT FROM 'OBJECT' OR len([
               path FOR path IN paths IF json_type(document, path[1]) <> 'NULL' AND CASE path[2]
                   WHEN 'string' THEN false
                   WHEN 'object' THEN json_type(document, path[1]) <> 'OBJECT'
                   WHEN 'boolean' THEN json_type(document, path[1]) <> 'BOOLEAN'
                   ELSE json_type(document, path[1]) NOT IN ('BIGINT', 'UBIGINT')
                       OR try_cast(json_extract_string(document, path[1]) AS BIGINT) IS NULL
                       OR (path[2] = 'int' AND try_cast(json_extract_string(document, path[1]) AS INT) IS NULL)
               END]) > 0) AS is_malformed,
           CASE WHEN NOT is_malformed THEN json_extract(document, '$.payload') END AS payload
    FROM typed_paths
),
members AS NOT MATERIALIZED (
    SELECT *, json_transform(
        CASE WHEN wire = 'envelope' THEN payload ELSE json_object(
            'op', payload.__op, 'ts_ms', payload.__source_ts_ms,
            'source', json_object('table', payload.__table, 'lsn', payload.__lsn, 'ts_ms', payload.__source_ts_ms),
            CASE WHEN json_extract_string(payload, '$.__op') = 'd' THEN 'before' ELSE 'after' END, payload) END,
        replace('{"before": ROW, "after": ROW, "op": "VARCHAR", "ts_ms": "BIGINT",
                  "source": {"db": "VARCHAR", "table": "VARCHAR", "lsn": "BIGINT", "txId": "BIGINT", "ts_ms": "BIGINT"},
                  "transaction": {"id": "VARCHAR", "data_collection_order": "BIGINT"}}',
                'ROW',
                '{"id": "BIGINT", "customer_id": "BIGINT", "product_id": "BIGINT", "quantity": "INT",
                  "total_price": "VARCHAR", "status": "VARCHAR", "created_at": "BIGINT", "updated_at": "BIGINT",
                  "name": "VARCHAR", "email": "VARCHAR", "phone": "VARCHAR", "category": "VARCHAR", "price": "VARCHAR",
                  "in_stock": "BOOLEAN", "weight_grams": "INT", "warehouse": "VARCHAR", "on_hand": "INT"}')) AS m
    FROM payloads
),
all_events AS NOT MATERIALIZED (
    SELECT origin, wire, table_name, topic, partition, "offset", kafka_ts, raw_value, is_tombstone, is_malformed,
           m.op AS cdc_op, m.ts_ms AS cdc_ts_ms, m.source.db AS src_db, m.source.table AS src_table,
           m.source.lsn AS src_lsn, m.source.txId AS src_tx_id, m.source.ts_ms AS src_ts_ms,
           m.transaction.id AS tx_id, m.transaction.data_collection_order AS tx_table_order,
           m.before AS before, m.after AS after, CASE WHEN cdc_op = 'd' THEN m.before ELSE m.after END AS image,
           CASE WHEN m.ts_ms BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamp(m.ts_ms * 1000) END AS event_time,
           CASE cdc_op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
                       WHEN 'r' THEN 'SNAPSHOT' ELSE 'UNKNOWN' END AS op_label,
           CASE WHEN is_tombstone THEN 'tombstone' WHEN is_malformed THEN 'parse_error'
                WHEN op_label = 'UNKNOWN' THEN 'unknown_op' WHEN image IS NULL THEN 'missing_image'
                WHEN CASE WHEN key_columns = ['id'] THEN image['id'] IS NULL
                          ELSE image['warehouse'] IS NULL OR image['product_id'] IS NULL END THEN 'null_key'
           END AS failure_reason
    FROM members
),
-- Valid changes with their image's columns. step counts a key's changes from the first, recency from the last.
all_changes AS NOT MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY origin, table_name, row_key) - step + 1 AS recency
    FROM (
        SELECT *, row_number() OVER (PARTITION BY origin, table_name, row_key
                                     ORDER BY cdc_op <> 'r', src_lsn NULLS FIRST, "offset", partition) AS step
        FROM (SELECT *, unnest(image),
                     CASE WHEN table_name = 'stock_levels' THEN [image.warehouse, image.product_id::VARCHAR]
                          ELSE [image.id::VARCHAR] END AS row_key
              FROM all_events WHERE failure_reason IS NULL)
    )
),
all_live AS NOT MATERIALIZED (
    SELECT *, event_time AS _cdc_event_time, cdc_op AS _cdc_op, src_lsn AS _cdc_lsn,
           CASE WHEN regexp_full_match(total_price, '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(total_price AS DECIMAL(18, 2)) END AS order_value
    FROM all_changes WHERE recency = 1 AND cdc_op <> 'd'
),
shop_events AS (
    SELECT * FROM all_events WHERE origin = 'shop' AND table_name IN ('orders', 'customers', 'products')
),
changes AS (SELECT * FROM all_changes WHERE origin = 'shop' AND table_name IN ('orders', 'customers', 'products')),
live AS (SELECT * FROM all_live WHERE origin = 'shop'),

-- The valid rows of order_changes, and the stored orders once they are merged.
waiting AS (
    SELECT *, unnest(image), cdc_op AS _cdc_op, src_lsn AS _cdc_lsn,
           CASE WHEN cdc_ts_ms BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamp(cdc_ts_ms * 1000) END AS _cdc_event_time
    FROM (SELECT *, CASE WHEN cdc_op = 'd' THEN before ELSE after END AS image FROM order_changes)
    WHERE cdc_op IN ('c', 'u', 'r', 'd') AND image.id IS NOT NULL
),
last_waiting AS (
    SELECT * FROM waiting
    QUALIFY row_number() OVER (PARTITION BY id
                               ORDER BY cdc_op <> 'r' DESC, src_lsn DESC NULLS LAST, "offset" DESC, partition DESC) = 1
),
kept_orders AS (SELECT * REPLACE (make_timestamp(epoch_us(_cdc_event_time)) AS _cdc_event_time) FROM stored_orders),
effective AS (
    SELECT w.* FROM last_waiting w LEFT JOIN kept_orders s ON s.id = w.id
    WHERE s.id IS NULL OR (w._cdc_op <> 'r') > (s._cdc_op <> 'r')
       OR ((w._cdc_op <> 'r') = (s._cdc_op <> 'r')
           AND (w._cdc_lsn > s._cdc_lsn OR (w._cdc_lsn IS NOT NULL AND s._cdc_lsn IS NULL)))
),
merged_orders AS (
    SELECT * FROM kept_orders ANTI JOIN effective USING (id)
    UNION ALL BY NAME
    SELECT * FROM effective WHERE cdc_op <> 'd'
),

-- The publishable rows of captured_changes, once for each message, with their images as JSON.
published AS (
    SELECT change_id, unnest(CASE WHEN op = 'd' THEN [0, 1] ELSE [0] END) AS seq, op, ts_ms, source, transaction,
           'dbserver1.public.' || source.table AS topic, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
           [CASE WHEN i IS NULL THEN 'null'
                 WHEN source.table = 'orders' THEN json_object(
                     'id', i.id, 'customer_id', i.customer_id, 'product_id', i.product_id, 'quantity', i.quantity,
                     'total_price', i.total_price::VARCHAR, 'status', i.status,
                     'created_at', floor(epoch_us(i.created_at) * 0.001)::BIGINT,
                     'updated_at', floor(epoch_us(i.updated_at) * 0.001)::BIGINT)
                 WHEN source.table = 'customers' THEN json_object(
                     'id', i.id, 'name', i.name, 'email', i.email, 'phone', i.phone,
                     'created_at', floor(epoch_us(i.created_at) * 0.001)::BIGINT)
                 ELSE json_object(
                     'id', i.id, 'name', i.name, 'category', i.category, 'price', i.price::VARCHAR,
                     'in_stock', i.in_stock, 'updated_at', floor(epoch_us(i.updated_at) * 0.001)::BIGINT)
            END::VARCHAR FOR i IN [before, after]] AS images
    FROM captured_changes
    WHERE source.schema = 'public' AND source.table IN ('orders', 'customers', 'products')
      AND op IN ('c', 'u', 'r', 'd') AND id IS NOT NULL
),

-- The source tables in wire form.
wire_rows AS (
    SELECT 'orders' AS table_name, * REPLACE (
        total_price::VARCHAR AS total_price, (delivery_date - DATE '1970-01-01')::INT AS delivery_date,
        floor(epoch_us(created_at) * 0.001)::BIGINT AS created_at,
        floor(epoch_us(updated_at) * 0.001)::BIGINT AS updated_at)
    FROM source_orders
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, * REPLACE (floor(epoch_us(created_at) * 0.001)::BIGINT AS created_at)
    FROM source_customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name,
           * REPLACE (price::VARCHAR AS price, floor(epoch_us(updated_at) * 0.001)::BIGINT AS updated_at)
    FROM source_products
)
