-- The last details call of each run and place, with its body if that is usable and its problem if not.
SELECT run_date, places_id,
    CASE
        WHEN http_status IS NULL THEN 'no status: the call timed out or broke off'
        WHEN http_status // 100 != 2 THEN 'HTTP status ' || http_status
        WHEN doc IS NULL THEN 'the body is missing or not JSON'
        WHEN json_type(doc) != 'OBJECT' THEN 'the body is not a JSON object'
        WHEN len(json_keys(doc)) = 0 THEN 'the body is an empty object'
    END AS problem,
    CASE WHEN problem IS NULL THEN doc END AS details
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM detail_responses)
QUALIFY row_number() OVER (PARTITION BY run_date, places_id ORDER BY requested_at DESC, request_id DESC) = 1
