[
    'id_evenement', 'horodatage', 'identifiant_utilisateur', 'adresse_ip', 'pays', 'type_appareil',
    'systeme_exploitation', 'type_evenement', 'id_session', 'latitude', 'longitude', 'latence_requete_ms',
    'methode_authentification', 'age_compte_jours', 'utilise_vpn', 'empreinte_appareil',
    'evt_id', 'ts', 'uid', 'source_ip', 'region', 'device_class', 'platform', 'action', 'sess_id', 'lat', 'lng',
    'delay_ms', 'auth_type', 'account_days', 'via_vpn', 'device_hash'
]
