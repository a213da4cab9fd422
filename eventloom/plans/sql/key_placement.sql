WITH {{logs}},
placed AS (
    SELECT topic, msg_key, log_partition, count(*) AS uses FROM logs WHERE octet_length(msg_key) > 0 GROUP BY ALL
)
SELECT topic, partitions, count(DISTINCT msg_key) AS distinct_keys, sum(uses)::BIGINT AS messages,
    coalesce(sum(uses) FILTER (place > 1), 0)::BIGINT AS stray_messages, min(hex(msg_key)) AS example_key_hex
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic, msg_key) AS partitions,
        row_number() OVER (PARTITION BY topic, msg_key ORDER BY uses DESC) AS place
    FROM placed
) GROUP BY ALL
