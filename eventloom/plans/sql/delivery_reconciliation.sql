WITH confirmed AS (SELECT DISTINCT * FROM delivery_reports WHERE error_code IS NULL)
SELECT 'lost' AS finding, report_id, log_partition, log_offset
FROM confirmed ANTI JOIN raw_log USING (log_partition, log_offset)
UNION ALL
SELECT 'different', report_id, log_partition, log_offset FROM confirmed JOIN raw_log USING (log_partition, log_offset)
WHERE confirmed.msg_key IS DISTINCT FROM raw_log.msg_key OR confirmed.msg_value IS DISTINCT FROM raw_log.msg_value
UNION ALL
SELECT 'unconfirmed', NULL, log_partition, log_offset FROM raw_log ANTI JOIN confirmed USING (log_partition, log_offset)
WHERE record_time >= (SELECT min(reported_at) FROM delivery_reports)
