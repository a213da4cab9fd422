WITH messages AS (FROM raw_log), {{decoded}},
renamed AS (
    SELECT *, 'canonical' AS source_producer, doc ->> 'timestamp' AS event_timestamp_raw, unnest(from_json(doc, '{
        "event_id": "TEXT", "user_id": "TEXT", "ip_address": "TEXT", "country_code": "TEXT", "device_type": "TEXT",
        "operating_system": "TEXT", "event_type": "TEXT", "session_id": "TEXT", "latitude": "DOUBLE",
        "longitude": "DOUBLE", "request_latency_ms": "INT", "auth_method": "TEXT", "account_age_days": "INT",
        "uses_vpn": "BOOLEAN", "device_fingerprint": "TEXT"
    }'))
    FROM (FROM decoded WHERE (doc ->> 'id_evenement') IS NULL AND (doc ->> 'evt_id') IS NULL)
    WHERE reason IS NULL AND coalesce(json_type(doc -> 'uses_vpn'), 'NULL') IN ('NULL', 'BOOLEAN') AND list_bool_and([
        coalesce(json_type(doc -> name), 'NULL') = 'NULL'
            OR json_type(doc -> name) IN ('BIGINT', 'UBIGINT') AND try_cast(doc ->> name AS INTEGER) IS NOT NULL
        FOR name IN ['request_latency_ms', 'account_age_days']
    ])
),
{{completed}}
SELECT log_partition, log_offset, {{normalized_columns}} FROM events
