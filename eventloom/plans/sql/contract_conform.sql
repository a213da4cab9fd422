SELECT {{published_columns}} FROM event_archive
WHERE event_timestamp_raw || user_id || ip_address || country_code || event_type IS NOT NULL
