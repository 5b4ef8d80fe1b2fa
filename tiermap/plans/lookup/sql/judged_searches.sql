-- Every search call once, with its outcome and the fields of an accepted first candidate.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM search_responses
),
checked AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no status: the call timed out or broke off'
            WHEN http_status // 100 != 2 THEN 'HTTP status ' || http_status
            WHEN doc IS NULL THEN 'the body is missing or not JSON'
            WHEN json_type(doc) != 'OBJECT' THEN 'the body is not a JSON object'
            WHEN json_type(doc, '$.places') NOT IN ('NULL', 'ARRAY') THEN 'places is not an array'
            WHEN json_type(doc, '$.places[0]') NOT IN ('NULL', 'OBJECT') THEN 'the first candidate is not an object'
            WHEN json_type(doc, '$.places[0].id') NOT IN ('NULL', 'VARCHAR') THEN 'the id is not a string'
            WHEN json_type(doc, '$.places[0].rating') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
                THEN 'the rating is not a number'
            WHEN json_type(doc, '$.places[0].userRatingCount') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                THEN 'the review count is not an integer'
            WHEN coalesce(len(json_keys(doc, '$.places[0]')), 0) = 0 THEN 'no place was found'
        END AS detail
    FROM parsed
)
SELECT request_id, run_date, requested_at, text_query, detail,
    if(detail IS NULL, 'matched', if(detail = 'no place was found', 'no_match', 'error')) AS outcome,
    CASE WHEN detail IS NULL THEN doc ->> '$.places[0].id' END AS places_id,
    CASE WHEN detail IS NULL THEN try_cast(doc ->> '$.places[0].rating' AS DOUBLE) END AS rating,
    CASE WHEN detail IS NULL THEN try_cast(doc ->> '$.places[0].userRatingCount' AS BIGINT) END AS reviews_count
FROM checked
