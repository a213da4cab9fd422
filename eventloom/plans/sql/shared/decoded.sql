{{documents}},
-- The same with a `reason` unless the message is well-formed.
decoded AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN NOT json_valid(text) THEN 'not_json'
        WHEN doc IS NULL THEN 'not_object'
        WHEN len(misfits) > 0 THEN 'wrong_type'
    END AS reason
    FROM (
        SELECT *, list_sort(list_filter(json_keys(doc), lambda name: json_type(doc -> name) <> 'NULL' AND CASE
            WHEN name IN ('latitude', 'longitude', 'lat', 'lng')
                THEN json_type(doc -> name) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            WHEN name IN ('latence_requete_ms', 'age_compte_jours', 'delay_ms', 'account_days')
                THEN json_type(doc -> name) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(doc ->> name AS INTEGER) IS NULL
            WHEN name IN ('utilise_vpn', 'via_vpn') THEN json_type(doc -> name) <> 'BOOLEAN'
            ELSE false
        END)) AS misfits
        FROM documents
    )
)
