WITH {{signins}}
SELECT source_producer, auth_method, uses_vpn, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    avg(failed::INTEGER) AS failure_rate, count(DISTINCT nullif(user_id, '')) FILTER (failed) AS failed_users
FROM signins GROUP BY ALL
