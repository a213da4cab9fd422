WITH {{raw_log_events}}
SELECT {{normalized_columns}} FROM branches WHERE source_producer = 'producer2'
