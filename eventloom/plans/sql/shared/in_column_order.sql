event_timestamp_raw NULLS FIRST, event_timestamp NULLS FIRST, user_id NULLS FIRST, ip_address NULLS FIRST,
country_code NULLS FIRST, device_type NULLS FIRST, operating_system NULLS FIRST, event_type NULLS FIRST,
session_id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, request_latency_ms NULLS FIRST,
auth_method NULLS FIRST, account_age_days NULLS FIRST, uses_vpn NULLS FIRST, device_fingerprint NULLS FIRST
