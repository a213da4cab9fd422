WITH {{raw_log_events}}
SELECT timezone('UTC', event_timestamp)::DATE AS event_date, source_producer, count(*) AS events,
    count(DISTINCT user_id) AS users,
    min(normalization_timestamp) AS first_arrival_ms, max(normalization_timestamp) AS last_arrival_ms
FROM events GROUP BY ALL
