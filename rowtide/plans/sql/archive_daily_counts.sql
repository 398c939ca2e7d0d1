SELECT table_name, event_time::DATE AS event_date, op_label, count(*) AS n_events,
       count(DISTINCT src_tx_id) AS n_transactions
FROM shop_events WHERE event_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-02' GROUP BY ALL
