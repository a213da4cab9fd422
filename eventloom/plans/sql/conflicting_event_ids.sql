WITH contents AS (
    SELECT * EXCLUDE (event_timestamp, normalization_timestamp) FROM event_archive WHERE event_id <> ''
),
grouped AS (
    SELECT source_producer, event_id, count(*) AS copies, list(DISTINCT to_json(contents)) AS found
    FROM contents GROUP BY source_producer, event_id
)
SELECT source_producer, event_id, copies, len(found) AS versions,
    array_to_string(list_filter(
        json_keys(found[1]),
        lambda name: list_unique(list_transform(found, lambda content: (content -> name)::VARCHAR)) > 1
    ), ',') AS differing_columns
FROM grouped WHERE len(found) > 1
