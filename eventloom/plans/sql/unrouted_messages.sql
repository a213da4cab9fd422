WITH messages AS (FROM raw_log), {{decoded}}
SELECT log_partition, log_offset, record_time,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), '') AS field_names,
    len(list_filter({{declared_fields}}, lambda name: (doc ->> name) IS NOT NULL))::INTEGER AS declared_values
FROM decoded WHERE reason IS NULL AND (doc ->> 'id_evenement') IS NULL AND (doc ->> 'evt_id') IS NULL
