WITH calls AS (
    SELECT 'search' AS service, text_query AS looked_up, run_date, request_id, requested_at, http_status
    FROM search_responses
    UNION
    SELECT 'details', places_id, run_date, request_id, requested_at, http_status FROM detail_responses
),
judged AS (
    SELECT *, coalesce(http_status // 100 = 2, false) AS succeeded,
        bool_or(http_status // 100 = 2) OVER same_lookup AS ever_succeeded,
        row_number() OVER (same_lookup ORDER BY requested_at DESC, request_id DESC) = 1 AS is_last
    FROM calls
    WINDOW same_lookup AS (PARTITION BY service, run_date, looked_up)
)
SELECT service, run_date, count(*) AS call_count,
    count(*) FILTER (is_last) AS lookup_count,
    count(*) FILTER (NOT is_last) AS repeated_calls,
    count(*) FILTER (NOT succeeded) AS failed_calls,
    count(*) FILTER (is_last AND ever_succeeded AND NOT succeeded) AS spoiled_lookups
FROM judged
GROUP BY ALL
