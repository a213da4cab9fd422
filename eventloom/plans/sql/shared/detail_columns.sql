user_id, ip_address, country_code, device_type, operating_system, event_type, session_id, latitude, longitude,
request_latency_ms, auth_method, account_age_days, uses_vpn, device_fingerprint, source_producer,
normalization_timestamp
