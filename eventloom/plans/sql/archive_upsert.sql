WITH {{raw_log_events}},
versions AS (
    SELECT true AS is_stored, {{normalized_columns}} FROM event_archive
    UNION ALL SELECT false, {{normalized_columns}} FROM events
)
SELECT {{normalized_columns}},
    CASE WHEN NOT bool_or(is_stored) OVER event THEN 'inserted' WHEN is_stored THEN 'kept' ELSE 'updated' END AS change
FROM versions WHERE event_id <> '' WINDOW event AS (PARTITION BY source_producer, event_id)
QUALIFY row_number() OVER (event ORDER BY normalization_timestamp DESC, is_stored, {{in_column_order}}) = 1
