WITH {{feed_messages}}, {{documents}}
SELECT connection_id, feed, count(*) AS published, count(*) FILTER (turn_in_feed = 1) AS first_deliveries,
    count(*) FILTER (turn_in_feed > 1 AND turn_in_connection = 1) AS replayed,
    count(*) FILTER (turn_in_connection > 1) AS repeated
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, text ORDER BY record_time, connection_id, line_no) AS turn_in_feed,
        row_number() OVER (PARTITION BY connection_id, text ORDER BY record_time, line_no) AS turn_in_connection
    FROM documents WHERE doc IS NOT NULL
) GROUP BY ALL
