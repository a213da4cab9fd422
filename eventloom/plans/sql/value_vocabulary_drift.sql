WITH {{raw_log_events}},
counts AS (
    SELECT source_producer, column_name, value,
        count(*) FILTER (NOT is_new) AS old_events, count(*) FILTER (is_new) AS new_events
    FROM (
        SELECT false AS is_new, {{detail_columns}} FROM event_archive
        UNION ALL SELECT true, {{detail_columns}} FROM events
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (country_code, device_type, operating_system, event_type, auth_method)
    ) GROUP BY ALL
)
SELECT *, old_events / nullif(sum(old_events) OVER side, 0) AS old_share,
    new_events / nullif(sum(new_events) OVER side, 0) AS new_share,
    CASE WHEN old_events = 0 THEN 'new' WHEN new_events = 0 THEN 'gone' ELSE 'both' END AS status
FROM counts WINDOW side AS (PARTITION BY source_producer, column_name)
