SELECT *, count(*) OVER event AS copies FROM event_archive WHERE event_id <> ''
WINDOW event AS (PARTITION BY source_producer, event_id)
QUALIFY row_number() OVER (event ORDER BY normalization_timestamp, {{in_column_order}}) = 1
UNION ALL
SELECT *, count(*) FROM event_archive WHERE event_id = '' GROUP BY ALL
