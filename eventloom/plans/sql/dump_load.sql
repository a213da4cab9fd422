WITH {{dump_events}}
SELECT file_id, {{normalized_columns}} FROM events
