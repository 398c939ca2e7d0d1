SELECT topic, partition, below + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - below - 1 AS n_missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS below FROM cdc_messages)
WHERE "offset" - below > 1
