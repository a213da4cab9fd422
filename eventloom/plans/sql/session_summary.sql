WITH steps AS (
    SELECT *,
        row_number() OVER (ORDER BY event_timestamp, event_id, event_type NULLS FIRST, user_id NULLS FIRST) AS turn
    FROM event_archive WHERE event_timestamp IS NOT NULL AND session_id <> ''
)
SELECT source_producer, session_id, first(user_id ORDER BY turn) AS user_id,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
    count(DISTINCT event_id) AS events, count(DISTINCT nullif(ip_address, '')) AS addresses,
    first(event_type ORDER BY turn) AS first_event_type, last(event_type ORDER BY turn) AS last_event_type
FROM steps GROUP BY source_producer, session_id
