WITH moments AS (
    SELECT DISTINCT table_name, id, kafka_ts, max(step) OVER (PARTITION BY table_name, id ORDER BY kafka_ts) AS step
    FROM changes
),
held AS (
    SELECT m.table_name, m.id, m.kafka_ts, v.name, v.email, v.category, v.price
    FROM moments m LEFT JOIN (FROM changes WHERE cdc_op <> 'd') v USING (table_name, id, step)
)
SELECT o.partition, o."offset", o.kafka_ts, o.cdc_op, o.src_lsn, o.id, o.customer_id, o.product_id, o.quantity,
       o.total_price, o.status, o.created_at, o.updated_at,
       c.name AS customer_name, c.email AS customer_email, p.name AS product_name, p.category, p.price AS current_price
FROM (FROM changes WHERE table_name = 'orders') o
ASOF LEFT JOIN (FROM held WHERE table_name = 'customers') c ON c.id = o.customer_id AND o.kafka_ts >= c.kafka_ts
ASOF LEFT JOIN (FROM held WHERE table_name = 'products') p ON p.id = o.product_id AND o.kafka_ts >= p.kafka_ts
