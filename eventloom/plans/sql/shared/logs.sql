logs AS (SELECT 'raw' AS topic, * FROM raw_log UNION ALL BY NAME SELECT 'normalized' AS topic, * FROM normalized_log)
