SELECT change_id, seq, topic, id,
       CASE WHEN seq = 0 THEN json_object('before', images[1]::JSON, 'after', images[2]::JSON, 'source', source,
                                          'op', op, 'ts_ms', ts_ms, 'transaction', transaction)::VARCHAR END AS payload
FROM published
