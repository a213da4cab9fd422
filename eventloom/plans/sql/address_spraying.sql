WITH {{signins}}
SELECT ip_address, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_start,
    count(DISTINCT user_id) FILTER (failed) AS failed_users,
    coalesce(len(list_intersect(list(user_id) FILTER (failed), list(user_id) FILTER (NOT failed))), 0) AS entered_users,
    min(event_timestamp) FILTER (failed) AS first_failure_at, max(event_timestamp) FILTER (failed) AS last_failure_at
FROM signins WHERE event_timestamp IS NOT NULL AND ip_address <> '' AND user_id <> ''
GROUP BY ALL HAVING failed_users >= 5
