WITH lists AS (
    SELECT request_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.places[*]') AS places
    FROM (SELECT DISTINCT * FROM search_responses WHERE http_status // 100 = 2)
)
SELECT request_id, candidate_no::INT AS candidate_no,
    if(json_type(place, '$.id') = 'VARCHAR', place ->> '$.id', NULL) AS places_id,
    if(json_type(place, '$.displayName.text') = 'VARCHAR', place ->> '$.displayName.text', NULL) AS place_name,
    try_cast((place -> '$.rating')::VARCHAR AS DOUBLE) AS rating,
    if(json_type(place, '$.userRatingCount') LIKE '%BIGINT', try_cast(place ->> '$.userRatingCount' AS BIGINT), NULL)
        AS reviews_count,
    try_cast((place -> '$.location.latitude')::VARCHAR AS DOUBLE) AS lat,
    try_cast((place -> '$.location.longitude')::VARCHAR AS DOUBLE) AS lon
FROM (SELECT request_id, unnest(places) AS place, generate_subscripts(places, 1) AS candidate_no FROM lists)
WHERE json_type(place) = 'OBJECT' AND len(json_keys(place)) > 0
