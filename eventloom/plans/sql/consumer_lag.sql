WITH {{logs}}
SELECT consumer_group, topic, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS pending_messages,
    min(record_time) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_pending,
    coalesce(next_offset < min(log_offset), false) AS expired
FROM logs JOIN (SELECT DISTINCT consumer_group, topic FROM group_offsets) USING (topic)
    LEFT JOIN group_offsets USING (consumer_group, topic, log_partition)
GROUP BY consumer_group, topic, log_partition, next_offset
