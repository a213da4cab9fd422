WITH {{raw_log_events}}
SELECT user_id, count(*) OVER account AS events, min(event_timestamp) OVER account AS first_seen,
    event_timestamp AS last_seen, ip_address AS last_ip_address, country_code AS last_country_code,
    device_fingerprint AS last_device_fingerprint, event_type AS last_event_type
FROM events WHERE event_timestamp IS NOT NULL AND user_id <> '' WINDOW account AS (PARTITION BY user_id)
QUALIFY 1 = row_number() OVER (
    account ORDER BY event_timestamp DESC, record_time DESC, log_partition DESC, log_offset DESC, source_producer DESC
)
