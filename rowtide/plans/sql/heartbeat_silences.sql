SELECT topic, lag(arrival) OVER (ORDER BY arrival) AS silent_from, arrival AS silent_until,
       epoch_ms(arrival) - epoch_ms(silent_from) AS silent_ms
FROM (SELECT topic, make_timestamp(epoch_us(timestamp)) AS arrival
      FROM cdc_messages WHERE topic = '__debezium-heartbeat.dbserver1')
QUALIFY silent_ms > 60000
