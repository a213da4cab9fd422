frames AS (
    SELECT *,
        CASE
            WHEN msg_value IS NULL THEN 'no_value'
            WHEN octet_length(msg_value) < 5 THEN 'too_short'
            WHEN hex(msg_value)[:2] <> '00' THEN 'bad_magic'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id
    FROM normalized_log
)
