SELECT DISTINCT report_id, log_partition, log_offset,
    epoch_us(reported_at) // 1000 - epoch_us(record_time) // 1000 AS delay_ms,
    delivery_reports.msg_value IS NOT DISTINCT FROM raw_log.msg_value AS same_value
FROM delivery_reports JOIN raw_log USING (log_partition, log_offset)
WHERE error_code IS NULL AND record_time BETWEEN reported_at - INTERVAL 5 MINUTE AND reported_at + INTERVAL 5 MINUTE
