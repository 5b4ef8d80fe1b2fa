-- The matches that get a probability, with the majority verdict on them.
SELECT request_id, places_id, nullif(avg(is_correct::INT), 0.5) > 0.5 AS verdict
FROM {{search_candidates}} AS candidates
LEFT JOIN match_labels USING (request_id)
WHERE candidate_no = 1 AND request_id IN (
    SELECT request_id FROM search_responses WHERE run_date = (SELECT max(run_date) FROM search_responses)
)
GROUP BY ALL
