SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT id) AS n_orders
FROM (SELECT id, lag(status) OVER w AS from_status, status AS to_status
      FROM changes WHERE table_name = 'orders' WINDOW w AS (PARTITION BY id ORDER BY step)
      QUALIFY cdc_op <> 'd' AND lag(cdc_op) OVER w <> 'd' AND from_status IS DISTINCT FROM to_status)
GROUP BY ALL
