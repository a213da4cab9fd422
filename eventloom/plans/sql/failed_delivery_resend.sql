SELECT min(report_id) AS first_report_id, count(DISTINCT report_id) AS failures, max(reported_at) AS last_failed_at,
    last(error_code ORDER BY reported_at, report_id) AS last_error, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM delivery_reports AS report
WHERE error_code IS NOT NULL AND NOT EXISTS (
    FROM raw_log WHERE msg_key IS NOT DISTINCT FROM report.msg_key AND msg_value IS NOT DISTINCT FROM report.msg_value
)
GROUP BY msg_key, msg_value
