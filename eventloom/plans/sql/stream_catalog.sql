WITH {{raw_log_events}}
SELECT 'raw_events_stream' AS stream_name, 32 AS column_count, count(*) AS row_count FROM decoded WHERE reason IS NULL
UNION ALL SELECT 'producer1_events', 19, count(*) FROM events WHERE source_producer = 'producer1'
UNION ALL SELECT 'producer2_events', 19, count(*) FROM events WHERE source_producer = 'producer2'
UNION ALL SELECT 'normalized_events_stream', 19, count(*) FROM events
