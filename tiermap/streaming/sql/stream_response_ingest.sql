SELECT request_id, run_date, text_query, outcome, places_id, rating, reviews_count FROM {{judged_searches}}
