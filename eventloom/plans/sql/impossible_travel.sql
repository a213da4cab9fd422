WITH sightings AS (
    SELECT DISTINCT user_id, event_timestamp, event_id, radians(latitude) AS lat, radians(longitude) AS lng
    FROM event_archive
    WHERE user_id <> '' AND event_timestamp IS NOT NULL AND uses_vpn IS NOT TRUE
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT user_id, lag(event_id) OVER route AS from_event_id, lag(event_timestamp) OVER route AS from_time,
    event_id AS to_event_id, event_timestamp AS to_time,
    2 * 6371 * asin(sqrt(least(1,
        sin((lat - lag(lat, 1, lat) OVER route) / 2) ^ 2
        + cos(lat) * cos(lag(lat, 1, lat) OVER route) * sin((lng - lag(lng, 1, lng) OVER route) / 2) ^ 2
    ))) AS distance_km
FROM sightings WINDOW route AS (PARTITION BY user_id ORDER BY event_timestamp, event_id, lat, lng)
QUALIFY distance_km > 500 AND distance_km > (epoch_us(to_time) - epoch_us(from_time)) / 3600e6 * 1000
