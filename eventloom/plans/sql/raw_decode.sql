WITH messages AS (FROM raw_log), {{decoded}}
SELECT log_partition, log_offset, record_time, unnest(json_transform(doc, '{
    "id_evenement": "VARCHAR", "horodatage": "VARCHAR", "identifiant_utilisateur": "VARCHAR", "adresse_ip": "VARCHAR",
    "pays": "VARCHAR", "type_appareil": "VARCHAR", "systeme_exploitation": "VARCHAR", "type_evenement": "VARCHAR",
    "id_session": "VARCHAR", "latitude": "DOUBLE", "longitude": "DOUBLE", "latence_requete_ms": "INTEGER",
    "methode_authentification": "VARCHAR", "age_compte_jours": "INTEGER", "utilise_vpn": "BOOLEAN",
    "empreinte_appareil": "VARCHAR",
    "evt_id": "VARCHAR", "ts": "VARCHAR", "uid": "VARCHAR", "source_ip": "VARCHAR", "region": "VARCHAR",
    "device_class": "VARCHAR", "platform": "VARCHAR", "action": "VARCHAR", "sess_id": "VARCHAR", "lat": "DOUBLE",
    "lng": "DOUBLE", "delay_ms": "INTEGER", "auth_type": "VARCHAR", "account_days": "INTEGER", "via_vpn": "BOOLEAN",
    "device_hash": "VARCHAR"
}'))
FROM decoded WHERE reason IS NULL
