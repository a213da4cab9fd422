WITH {{logs}}
SELECT topic, log_partition, lag(log_offset) OVER by_offset + 1 AS first_missing, log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing, lag(record_time) OVER by_offset AS time_before, record_time AS time_after
FROM logs WINDOW by_offset AS (PARTITION BY topic, log_partition ORDER BY log_offset) QUALIFY missing > 0
