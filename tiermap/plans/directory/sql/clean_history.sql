-- The rating history with NaN as null.
SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM rating_history
