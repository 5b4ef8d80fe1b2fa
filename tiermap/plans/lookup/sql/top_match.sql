SELECT request_id, outcome, detail, places_id, rating, reviews_count FROM {{judged_searches}}
