-- The `renamed` events with their times, without defaults.
branches AS (
    SELECT *, epoch_us(date_trunc('millisecond', record_time)) // 1000 AS normalization_timestamp,
        CASE WHEN regexp_full_match(
            event_timestamp_raw,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7])([0-5]\d)?|18(00)?))'
        ) THEN try_cast(event_timestamp_raw AS TIMESTAMPTZ) END AS event_timestamp
    FROM renamed WHERE event_id IS NOT NULL
),
-- The same with defaults.
events AS (
    SELECT * REPLACE (
        coalesce(device_type, 'unknown') AS device_type,
        coalesce(operating_system, 'unknown') AS operating_system,
        coalesce(auth_method, 'unknown') AS auth_method
    ) FROM branches
)
