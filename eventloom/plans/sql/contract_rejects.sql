SELECT {{published_columns}}, concat_ws(',',
    if(event_timestamp_raw IS NULL, 'timestamp', NULL), if(user_id IS NULL, 'user_id', NULL),
    if(ip_address IS NULL, 'ip_address', NULL), if(country_code IS NULL, 'country_code', NULL),
    if(event_type IS NULL, 'event_type', NULL)
) AS missing_fields
FROM event_archive WHERE missing_fields <> ''
