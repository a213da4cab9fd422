WITH {{dump_events}}
SELECT {{normalized_columns}} FROM events ANTI JOIN event_archive USING (source_producer, event_id)
WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY source_producer, event_id ORDER BY record_time, file_id, line_no) = 1
