-- Each of `messages` with its text and, if that is a JSON object, the object as `doc`.
documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM messages)
)
