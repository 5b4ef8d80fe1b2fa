SELECT run_date, category, count(*) AS provider_rows,
    count(*) FILTER (outcome = 'matched') AS matched_rows,
    count(*) FILTER (outcome = 'no_match') AS no_match_rows,
    provider_rows - matched_rows - no_match_rows AS error_rows,
    count(rating) AS rated_rows,
    count(*) FILTER (point['lat'] IS NOT NULL AND point['lon'] IS NOT NULL) AS located_rows
FROM {{looked_up_providers}}
WHERE run_date IN (SELECT run_date FROM search_responses)
GROUP BY run_date, category
