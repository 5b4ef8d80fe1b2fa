SELECT service, make_timestamp(epoch_us(requested_at) // 600000000 * 600000000) AS window_start,
    count(*) AS call_count,
    count(*) FILTER (http_status IS NULL OR http_status // 100 != 2) AS failed_count,
    count(*) FILTER (http_status IS NULL) AS timeout_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    avg(elapsed_ms) AS mean_elapsed_ms,
    failed_count > call_count / 2 AS outage
FROM (
    SELECT 'search' AS service, request_id, requested_at, http_status, elapsed_ms FROM search_responses
    UNION
    SELECT 'details', request_id, requested_at, http_status, elapsed_ms FROM detail_responses
)
GROUP BY service, window_start
