WITH {{signins}}
SELECT user_id, device_fingerprint, min(event_timestamp) AS first_signin_at,
    rank() OVER (PARTITION BY user_id ORDER BY first_signin_at) - 1 AS known_devices,
    rank() OVER (PARTITION BY device_fingerprint ORDER BY first_signin_at) - 1 AS earlier_users
FROM signins WHERE NOT failed AND event_timestamp IS NOT NULL AND user_id <> '' AND device_fingerprint <> ''
GROUP BY user_id, device_fingerprint QUALIFY known_devices > 0
