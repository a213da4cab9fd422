event_id, event_timestamp_raw AS "timestamp", {{detail_columns}}
