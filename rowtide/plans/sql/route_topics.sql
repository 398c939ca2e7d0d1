SELECT topic,
       CASE WHEN starts_with(topic, '__') OR starts_with(topic, 'debezium') THEN 'control'
            WHEN table_name IS NULL THEN 'unsubscribed' ELSE 'table' END AS route,
       table_name, count(*) AS n_messages, count(value) FILTER (table_name IS NOT NULL) AS n_routed
FROM cdc_messages LEFT JOIN declared USING (topic) GROUP BY ALL
