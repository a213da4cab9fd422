WITH {{logs}},
counted AS (
    SELECT *, nullif(hex(msg_key), '') AS key, count(key) OVER (PARTITION BY topic, log_partition, key) AS uses
    FROM logs
)
SELECT topic, log_partition, count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, count(*) - count(key) AS keyless,
    count(DISTINCT key) AS distinct_keys, first(key ORDER BY uses DESC, key) AS top_key_hex,
    max(uses) AS top_key_messages
FROM counted GROUP BY topic, log_partition
