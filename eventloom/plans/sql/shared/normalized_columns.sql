event_id, event_timestamp_raw, event_timestamp, {{detail_columns}}
