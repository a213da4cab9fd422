WITH {{logs}}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY log_partition, log_offset)::INTEGER AS position,
    log_partition, log_offset, record_time, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM logs QUALIFY position <= 5
