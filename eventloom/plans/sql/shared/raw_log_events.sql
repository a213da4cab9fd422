messages AS (FROM raw_log),
{{events}}
