WITH {{feed_messages}}, {{documents}}
SELECT connection_id, feed_connections.feed, http_status, count(line_no) AS line_count, count(doc) AS published,
    count(text) - count(doc) AS rejected, count(line_no) - count(text) AS ignored_lines,
    max(record_time) FILTER (doc IS NOT NULL) AS last_published_at
FROM feed_connections LEFT JOIN feed_lines USING (connection_id) LEFT JOIN documents USING (connection_id, line_no)
GROUP BY ALL
