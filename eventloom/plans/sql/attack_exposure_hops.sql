WITH RECURSIVE {{signins}},
links AS (
    SELECT user_id, 'device' AS kind, device_fingerprint AS link FROM signins WHERE NOT failed
    UNION SELECT user_id, 'address', ip_address FROM signins WHERE NOT failed AND NOT uses_vpn
),
reached (user_id, hops, nearest_attacked) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM signins WHERE failed AND event_timestamp IS NOT NULL AND user_id <> ''
    GROUP BY user_id, time_bucket(INTERVAL 1 HOUR, event_timestamp) HAVING count(DISTINCT event_id) >= 10
    UNION ALL
    SELECT far.user_id, min(hops) + 1, min(nearest_attacked)
    FROM reached JOIN links AS near USING (user_id) JOIN links AS far USING (kind, link)
    WHERE link <> '' AND far.user_id <> '' AND far.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY far.user_id
)
FROM reached
