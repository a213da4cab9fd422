WITH RECURSIVE used AS (
    SELECT DISTINCT user_id, nullif(device_fingerprint, '') AS device FROM event_archive WHERE user_id <> ''
),
reach (user_id, other) AS (
    SELECT user_id, user_id FROM used
    UNION
    SELECT reach.user_id, far.user_id
    FROM reach JOIN used AS near ON near.user_id = reach.other JOIN used AS far ON far.device = near.device
)
SELECT reach.user_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_users,
    count(DISTINCT device) AS cluster_devices
FROM reach JOIN used ON used.user_id = reach.other GROUP BY ALL
