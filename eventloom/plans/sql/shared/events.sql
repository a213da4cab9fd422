{{decoded}},
renamed AS (
    SELECT *, 'producer1' AS source_producer,
        doc ->> 'id_evenement' AS event_id, doc ->> 'horodatage' AS event_timestamp_raw,
        doc ->> 'identifiant_utilisateur' AS user_id, doc ->> 'adresse_ip' AS ip_address,
        doc ->> 'pays' AS country_code, doc ->> 'type_appareil' AS device_type,
        doc ->> 'systeme_exploitation' AS operating_system, doc ->> 'type_evenement' AS event_type,
        doc ->> 'id_session' AS session_id,
        (doc ->> 'latitude')::DOUBLE AS latitude, (doc ->> 'longitude')::DOUBLE AS longitude,
        (doc ->> 'latence_requete_ms')::INTEGER AS request_latency_ms,
        doc ->> 'methode_authentification' AS auth_method, (doc ->> 'age_compte_jours')::INTEGER AS account_age_days,
        (doc ->> 'utilise_vpn')::BOOLEAN AS uses_vpn, doc ->> 'empreinte_appareil' AS device_fingerprint
    FROM decoded WHERE reason IS NULL
    UNION ALL
    SELECT *, 'producer2',
        doc ->> 'evt_id', doc ->> 'ts', doc ->> 'uid', doc ->> 'source_ip', doc ->> 'region', doc ->> 'device_class',
        doc ->> 'platform', doc ->> 'action', doc ->> 'sess_id', (doc ->> 'lat')::DOUBLE, (doc ->> 'lng')::DOUBLE,
        (doc ->> 'delay_ms')::INTEGER, doc ->> 'auth_type', (doc ->> 'account_days')::INTEGER,
        (doc ->> 'via_vpn')::BOOLEAN, doc ->> 'device_hash'
    FROM decoded WHERE reason IS NULL
),
{{completed}}
