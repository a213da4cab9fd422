WITH {{feed_messages}}, {{documents}}
SELECT connection_id, line_no, feed, record_time AS received_at,
    if(json_valid(text), 'not_object', 'not_json') AS reason, text AS payload
FROM documents WHERE doc IS NULL
