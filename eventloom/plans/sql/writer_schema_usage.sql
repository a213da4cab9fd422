WITH {{frames}},
usage AS (
    SELECT timezone('UTC', record_time)::DATE AS log_date, schema_id, count(*) AS messages
    FROM frames WHERE status = 'ok' GROUP BY ALL
),
known AS (SELECT *, schema_version = max(schema_version) OVER (PARTITION BY subject) AS is_latest FROM schema_versions)
SELECT log_date, schema_id, subject, schema_version, is_latest, messages,
    messages / sum(messages) OVER (PARTITION BY log_date) AS share
FROM usage LEFT JOIN known USING (schema_id)
