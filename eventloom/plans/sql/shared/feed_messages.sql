-- The payloads of the data lines of accepted connections.
messages AS (
    SELECT connection_id, line_no, feed, received_at AS record_time, encode(line[7:]) AS msg_value
    FROM (
        SELECT *, regexp_replace(line_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS line FROM feed_lines
    ) JOIN feed_connections USING (connection_id)
    WHERE http_status = 200 AND starts_with(line, 'data: ')
)
