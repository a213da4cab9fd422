WITH {{raw_log_events}}
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(back) AS window_start,
    count(DISTINCT event_id) AS failures,
    min(event_timestamp) AS first_failure_at, max(event_timestamp) AS last_failure_at
FROM (SELECT *, unnest([0, 5]) AS back FROM events)
WHERE event_type IN ('acces_refuse', 'signin_denied') AND event_timestamp IS NOT NULL AND user_id <> ''
GROUP BY ALL HAVING failures >= 5
