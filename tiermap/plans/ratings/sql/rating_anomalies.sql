WITH readings AS (
    SELECT * FROM {{clean_history}}
    WHERE provider_id IS NOT NULL AND fetched_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider_id, source, fetched_at
        ORDER BY rating DESC NULLS LAST, reviews_count DESC NULLS LAST, places_id NULLS LAST
    ) = 1
)
SELECT later.provider_id, later.source, later.fetched_at, earlier.fetched_at AS previous_day,
    coalesce(later.places_id != earlier.places_id, false) AS place_switched,
    coalesce(
        earlier.reviews_count > 0 AND 10 * later.reviews_count::HUGEINT < 9 * earlier.reviews_count::HUGEINT, false
    ) AS count_dropped,
    coalesce(later.rating != earlier.rating AND abs(later.rating - earlier.rating) > 0.45, false) AS rating_jumped
FROM readings AS later
ASOF JOIN readings AS earlier
    ON later.provider_id = earlier.provider_id AND later.source = earlier.source
    AND later.fetched_at > earlier.fetched_at
WHERE place_switched OR count_dropped OR rating_jumped
