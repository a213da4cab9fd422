SELECT feed, time_bucket(INTERVAL 1 HOUR, reported_at) AS hour_start, error_code, count(*) AS failures,
    count(*) FILTER (is_stored) AS stored_anyway
FROM (
    SELECT DISTINCT *, EXISTS (
        FROM raw_log
        WHERE msg_key IS NOT DISTINCT FROM report.msg_key AND msg_value IS NOT DISTINCT FROM report.msg_value
    ) AS is_stored
    FROM delivery_reports AS report WHERE error_code IS NOT NULL
) GROUP BY ALL
