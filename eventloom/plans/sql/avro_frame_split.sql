WITH {{frames}}
SELECT log_partition, log_offset, status, schema_id, CASE WHEN status = 'ok' THEN hex(msg_value)[11:] END AS body_hex
FROM frames
