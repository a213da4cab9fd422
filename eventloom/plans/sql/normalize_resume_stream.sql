WITH {{raw_log_events}}
SELECT log_partition, log_offset, {{normalized_columns}}
FROM events LEFT JOIN (FROM group_offsets WHERE consumer_group = 'normalizer' AND topic = 'raw') USING (log_partition)
WHERE next_offset IS NULL OR log_offset >= next_offset
