WITH messages AS (SELECT DISTINCT * FROM delivery_reports WHERE error_code IS NULL), {{documents}}
SELECT report_id, feed,
    coalesce(list_filter(doc ->> ['id_evenement', 'evt_id', 'event_id', 'id', 'eventId'], lambda id: id <> '')[1], '')
        AS event_id,
    coalesce(CASE
        WHEN doc IS NULL AND msg_value IS NOT NULL THEN try(decode(msg_key))
        ELSE list_filter(doc ->> ['identifiant_utilisateur', 'uid', 'user_id', 'userId'], lambda id: id <> '')[1]
    END, '') AS user_id,
    log_partition, log_offset
FROM documents
