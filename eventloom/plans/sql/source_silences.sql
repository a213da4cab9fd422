WITH silences AS (
    SELECT source_producer, normalization_timestamp AS until_ms,
        lag(normalization_timestamp) OVER (PARTITION BY source_producer ORDER BY normalization_timestamp) AS from_ms
    FROM event_archive QUALIFY until_ms - from_ms > 30 * 60 * 1000
)
SELECT source_producer, make_timestamptz(from_ms * 1000) AS silent_from,
    make_timestamptz(until_ms * 1000) AS silent_until, until_ms - from_ms AS silence_ms,
    (
        SELECT count(*) FROM event_archive
        WHERE source_producer = silences.source_producer AND normalization_timestamp >= until_ms
            AND epoch_us(event_timestamp) > from_ms * 1000 AND epoch_us(event_timestamp) < until_ms * 1000
    ) AS delayed_events
FROM silences
