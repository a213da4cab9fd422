SELECT device_fingerprint, count(*) AS events, count(*) FILTER (is_ahead) AS ahead_events,
    count(*) FILTER (is_reset) AS reset_events, max(lead_ms) FILTER (is_ahead) AS max_ahead_ms,
    make_timestamptz(1000 * max(normalization_timestamp) FILTER (is_ahead OR is_reset)) AS last_fault_at
FROM (
    SELECT *, epoch_us(date_trunc('millisecond', event_timestamp)) // 1000 - normalization_timestamp AS lead_ms,
        lead_ms > 60000 AS is_ahead, lead_ms < -365 * 86400000::BIGINT AS is_reset
    FROM event_archive WHERE event_timestamp IS NOT NULL AND device_fingerprint <> ''
) GROUP BY device_fingerprint HAVING bool_or(is_ahead OR is_reset)
