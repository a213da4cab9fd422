WITH {{raw_log_events}}
SELECT {{normalized_columns}} FROM (
    SELECT * REPLACE (CASE WHEN NOT contains(event_timestamp_raw, '.') THEN event_timestamp END AS event_timestamp)
    FROM events
)
