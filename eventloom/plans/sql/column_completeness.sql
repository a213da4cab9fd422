WITH cells AS (
    FROM (
        SELECT source_producer, make_timestamp(normalization_timestamp * 1000)::DATE AS arrival_date,
            COLUMNS(* EXCLUDE (source_producer, normalization_timestamp))::VARCHAR
        FROM event_archive
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_producer, arrival_date))))
)
SELECT source_producer, arrival_date, column_name, count(*) AS events, count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (value = 'unknown' AND column_name IN ('device_type', 'operating_system', 'auth_method'))
        AS default_values,
    (count(*) - null_values - empty_values - default_values) / count(*) AS filled_share
FROM cells GROUP BY source_producer, arrival_date, column_name
