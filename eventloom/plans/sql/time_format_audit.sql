WITH {{raw_log_events}}
SELECT source_producer, regexp_replace(event_timestamp_raw, '[0-9]', '9', 'g') AS shape, count(*) AS events,
    count(event_timestamp) FILTER (NOT contains(event_timestamp_raw, '.')) AS strict_parsed,
    count(event_timestamp) AS tolerant_parsed, min(event_timestamp_raw) AS example
FROM events GROUP BY ALL
