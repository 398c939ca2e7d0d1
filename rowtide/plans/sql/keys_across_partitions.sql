SELECT table_name, id, count(*) AS n_partitions, first(partition ORDER BY n DESC, partition) AS home_partition,
       sum(n)::BIGINT AS n_messages, (sum(n) - max(n))::BIGINT AS n_strays
FROM (SELECT table_name, id, partition, count(DISTINCT "offset") AS n FROM changes GROUP BY ALL)
GROUP BY table_name, id HAVING n_partitions > 1
