SELECT country_code, uses_vpn, len(ms) AS requests, ms[ceil(len(ms) * 50 / 100)::BIGINT] AS p50_ms,
    ms[ceil(len(ms) * 95 / 100)::BIGINT] AS p95_ms, ms[ceil(len(ms) * 99 / 100)::BIGINT] AS p99_ms,
    ms[-1] AS max_ms, list_avg(ms) AS mean_ms
FROM (
    SELECT country_code, uses_vpn, list_sort(list(request_latency_ms)) AS ms
    FROM event_archive WHERE request_latency_ms >= 0 GROUP BY ALL
)
