SELECT source_producer, make_timestamp(normalization_timestamp * 1000)::DATE AS arrival_date, count(*) AS events,
    count(*) - count(delay) AS untimed, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 60000) AS over_minute, count(*) FILTER (delay > 3600000) AS over_hour,
    list(delay ORDER BY delay NULLS LAST)[ceil(count(delay) * 50 / 100)::BIGINT] AS p50_ms,
    list(delay ORDER BY delay NULLS LAST)[ceil(count(delay) * 99 / 100)::BIGINT] AS p99_ms,
    max(delay) AS max_ms
FROM (
    SELECT *, normalization_timestamp - epoch_us(date_trunc('millisecond', event_timestamp)) // 1000 AS delay
    FROM event_archive
) GROUP BY ALL
