WITH messages AS (FROM raw_log), {{documents}}
SELECT member.key AS field_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    member.key IN {{declared_fields}} AS declared,
    count(*) AS messages, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM documents, json_each(doc) AS member GROUP BY ALL
