WITH {{raw_log_events}}
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS window_start, source_producer, event_type,
    count(*) FILTER (record_time <= event_timestamp + INTERVAL 10 MINUTE) AS on_time_events,
    count(*) FILTER (record_time > event_timestamp + INTERVAL 10 MINUTE) AS late_events,
    max(request_latency_ms) AS max_latency_ms
FROM events WHERE event_timestamp IS NOT NULL GROUP BY ALL
