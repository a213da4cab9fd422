SELECT source_producer, event_id, normalization_timestamp, column_name FROM (
    SELECT source_producer, event_id, normalization_timestamp,
        latitude BETWEEN -90 AND 90 AS latitude, longitude BETWEEN -180 AND 180 AS longitude,
        request_latency_ms >= 0 AS request_latency_ms, account_age_days >= 0 AS account_age_days,
        regexp_full_match(country_code, '[A-Z]{2}') AS country_code,
        event_timestamp_raw IS NULL OR event_timestamp IS NOT NULL AS event_timestamp_raw,
        CASE
            WHEN regexp_full_match(ip_address, '\d{1,3}(\.\d{1,3}){3}')
                THEN list_max(string_split(ip_address, '.')::INTEGER[]) <= 255
            ELSE regexp_full_match(ip_address, '[0-9a-fA-F:]*') AND len(string_split(ip_address, ':')) BETWEEN 3 AND 8
        END AS ip_address
    FROM event_archive
) UNPIVOT (plausible FOR column_name IN (COLUMNS(* EXCLUDE (source_producer, event_id, normalization_timestamp))))
WHERE NOT plausible
