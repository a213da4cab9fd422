WITH {{signins}},
attempts AS (SELECT DISTINCT user_id, event_id, event_timestamp, failed FROM signins WHERE user_id <> '')
SELECT user_id, success.event_id, success.event_timestamp, count(*) AS failures,
    min(failure.event_timestamp) AS first_failure_at
FROM attempts AS success JOIN attempts AS failure USING (user_id)
WHERE failure.failed AND NOT success.failed AND failure.event_timestamp < success.event_timestamp
    AND failure.event_timestamp >= success.event_timestamp - INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) >= 5
