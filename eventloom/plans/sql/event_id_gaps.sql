WITH counters AS (
    SELECT source_producer, regexp_extract(event_id, '\d+')::BIGINT AS counter FROM event_archive
    WHERE regexp_full_match(source_producer || '/' || event_id, '(producer1/EV_|producer2/E)\d{1,18}')
)
SELECT source_producer, lag(counter) OVER (PARTITION BY source_producer ORDER BY counter) + 1 AS first_missing,
    counter - 1 AS last_missing, counter - first_missing AS missing
FROM counters QUALIFY missing > 0
