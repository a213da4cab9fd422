WITH {{raw_log_events}},
marked AS (
    SELECT user_id, event_timestamp, uses_vpn,
        event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) + INTERVAL 30 MINUTE
            AS opens
    FROM events WHERE event_timestamp IS NOT NULL AND user_id <> ''
)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS events,
    count(*) FILTER (uses_vpn) AS vpn_events
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit FROM marked)
GROUP BY user_id, visit
