WITH {{raw_log_events}},
yields AS (
    SELECT log_partition, log_offset, list_sort(list(source_producer)) AS sources,
        count(*) - count(event_timestamp_raw || user_id || ip_address || country_code || event_type) AS incomplete
    FROM events GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 HOUR, record_time) AS hour_start, count(*) AS messages, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND sources IS NULL) AS unrouted,
    count(*) FILTER (sources = ['producer1']) AS french_only, count(*) FILTER (sources = ['producer2']) AS english_only,
    count(*) FILTER (len(sources) = 2) AS both_ids, coalesce(sum(len(sources)), 0)::BIGINT AS output_rows,
    coalesce(sum(incomplete), 0)::BIGINT AS contract_rejects
FROM decoded LEFT JOIN yields USING (log_partition, log_offset) GROUP BY ALL
