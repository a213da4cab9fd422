WITH known AS (
    SELECT *, schema_version = max(schema_version) OVER (PARTITION BY subject) AS is_latest FROM schema_versions
),
fields AS (
    SELECT schema_id, lower(field ->> 'name') AS name,
        if(name = 'timestamp', 'event_timestamp_raw', name) AS column_name,
        CASE WHEN json_type(field -> 'type') = 'ARRAY' THEN field -> '$.type[*]' ELSE [field -> 'type'] END AS branches,
        list_transform(branches, lambda branch: coalesce(branch ->> 'logicalType', branch ->> 'type', branch ->> '$'))
            AS types,
        NOT list_contains(types, 'null') AS required
    FROM (SELECT schema_id, unnest(schema_text -> '$.fields[*]') AS field FROM known)
),
stored AS (
    SELECT schema_id, column_name, MAP {
        'VARCHAR': 'string', 'INTEGER': 'int', 'BIGINT': 'long', 'DOUBLE': 'double', 'BOOLEAN': 'boolean',
        'TIMESTAMP WITH TIME ZONE': 'timestamp-millis'
    }[column_type] AS avro_type
    FROM known, (DESCRIBE event_archive)
),
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM event_archive) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
SELECT subject, schema_version, coalesce(name, column_name) AS field_name, is_latest,
    CASE
        WHEN name IS NULL THEN 'extra'
        WHEN avro_type IS NULL THEN 'missing'
        WHEN list_filter(types, lambda kind: kind <> 'null') = [avro_type] THEN 'ok'
        ELSE 'wrong_type'
    END AS status,
    required, if(required, (SELECT count(*) FROM event_archive) - coalesce(filled_rows, 0), 0) AS rejected_rows
FROM fields FULL JOIN stored USING (schema_id, column_name) JOIN known USING (schema_id)
    LEFT JOIN filled USING (column_name)
