WITH timed AS (
    SELECT source_producer, floor(normalization_timestamp / 60000) AS batch,
        epoch_us(date_trunc('millisecond', event_timestamp)) // 1000 AS sent,
        least(sent, normalization_timestamp) AS capped
    FROM event_archive WHERE event_timestamp IS NOT NULL
),
lagging AS (
    SELECT source_producer,
        max(sent) OVER own - sent AS behind, max(capped) OVER own - capped AS behind_capped,
        max(sent) OVER shared - sent AS behind_all, max(capped) OVER shared - capped AS behind_all_capped
    FROM timed
    WINDOW own AS (PARTITION BY source_producer ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        shared AS (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source_producer, allowed_minutes, count(*) AS events,
    count(*) FILTER (behind > allowed_minutes * 60000) AS dropped,
    count(*) FILTER (behind_capped > allowed_minutes * 60000) AS dropped_if_capped,
    count(*) FILTER (behind_all > allowed_minutes * 60000) AS dropped_if_shared,
    count(*) FILTER (behind_all_capped > allowed_minutes * 60000) AS dropped_if_shared_and_capped
FROM (SELECT *, unnest([1, 10, 60, 1440, 10080]) AS allowed_minutes FROM lagging) GROUP BY ALL
