-- The rating history as it reads back from CSV, which cannot tell an empty string from null.
SELECT * REPLACE (
    nullif(provider_id, '') AS provider_id, nullif(rating_source, '') AS rating_source,
    nullif(places_id, '') AS places_id, nullif(source, '') AS source
)
FROM rating_history
