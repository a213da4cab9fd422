SELECT (4 - bit_count(grouping(event_date, source_producer, country_code, event_type)))::INTEGER AS depth,
    event_date, source_producer, country_code, event_type, count(*) AS events,
    count(DISTINCT nullif(user_id, '')) AS users, count(*) FILTER (uses_vpn) AS vpn_events,
    avg(request_latency_ms) FILTER (request_latency_ms >= 0) AS mean_latency_ms
FROM (SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date FROM event_archive) WHERE event_date IS NOT NULL
GROUP BY ROLLUP (event_date, source_producer, country_code, event_type) HAVING count(*) > 0
