WITH {{logs}},
hours AS (SELECT DISTINCT topic, log_partition, time_bucket(INTERVAL 1 HOUR, record_time) AS hour_start FROM logs)
SELECT topic, log_partition, hour_start, min(log_offset) AS next_offset, count(*) AS messages_since
FROM hours JOIN logs USING (topic, log_partition) WHERE record_time >= hour_start GROUP BY ALL
