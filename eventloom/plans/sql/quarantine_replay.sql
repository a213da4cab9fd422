WITH failed AS (
    WITH messages AS (FROM raw_log), {{decoded}}
    FROM decoded WHERE reason = 'wrong_type' OR coalesce(doc ->> 'id_evenement', doc ->> 'evt_id') IS NULL
),
members AS (
    SELECT log_partition, log_offset, record_time, member.value,
        translate(member.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM failed, json_each(doc) AS member
    QUALIFY row_number() OVER (PARTITION BY log_partition, log_offset, name ORDER BY member.id DESC) = 1
),
messages AS (
    SELECT log_partition, log_offset, record_time, encode(json_group_object(name, CASE
        WHEN name IN (
            'latitude', 'longitude', 'latence_requete_ms', 'age_compte_jours', 'utilise_vpn',
            'lat', 'lng', 'delay_ms', 'account_days', 'via_vpn'
        ) AND regexp_full_match(value ->> '$', 'true|false|null|-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        THEN (value ->> '$')::JSON ELSE value
    END)::VARCHAR) AS msg_value
    FROM members GROUP BY ALL
),
{{events}}
SELECT log_partition, log_offset, {{normalized_columns}} FROM events
