WITH scored AS (
    SELECT *,
        list_distinct(regexp_extract_all(lower(nfc_normalize(place_name)), '[\p{L}\p{N}]+')) AS named,
        list_distinct(regexp_extract_all(lower(nfc_normalize(text_query)), '[\p{L}\p{N}]+')) AS asked,
        if(len(named) > 0, len(list_intersect(named, asked)) / len(list_distinct(named || asked)), 0) AS score
    FROM {{search_candidates}} AS candidates
    JOIN (SELECT DISTINCT request_id, text_query FROM search_responses) AS calls USING (request_id)
),
best AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, candidate_no) = 1
)
SELECT request_id, top.places_id, top.score AS name_score,
    best.candidate_no AS best_candidate_no, best.places_id AS best_places_id, best.score AS best_score,
    CASE WHEN abs(top.lat) <= 90 AND top.lon IS NOT NULL THEN 2 * 6371.0088 * asin(sqrt(least(1,
        sin(radians(top.lat - 44.9778) / 2) ^ 2
        + cos(radians(top.lat)) * cos(radians(44.9778)) * sin(radians(top.lon + 93.2650) / 2) ^ 2
    ))) END AS distance_km,
    distance_km > 50 AS outside_bias
FROM scored AS top JOIN best USING (request_id)
WHERE top.candidate_no = 1
