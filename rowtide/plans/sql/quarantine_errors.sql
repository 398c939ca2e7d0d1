SELECT topic, partition, "offset", failure_reason IS NULL AS accepted, failure_reason,
       CASE WHEN accepted THEN image.id END AS id
FROM shop_events
