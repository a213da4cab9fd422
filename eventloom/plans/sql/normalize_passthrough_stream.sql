WITH {{raw_log_events}}
SELECT {{normalized_columns}} FROM branches
