WITH messages AS (FROM raw_log), {{decoded}}
SELECT log_partition, log_offset, record_time, reason,
    CASE WHEN reason = 'wrong_type' THEN array_to_string(misfits, ',') END AS bad_fields,
    octet_length(msg_value) AS value_bytes
FROM decoded WHERE reason IS NOT NULL
