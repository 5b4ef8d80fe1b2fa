SELECT searched.request_id, searched.places_id, detail.request_id AS detail_request_id,
    (epoch_us(detail.requested_at) - epoch_us(searched.requested_at)) // 1000 AS wait_ms
FROM {{judged_searches}} AS searched
LEFT JOIN detail_responses AS detail
    ON detail.places_id = searched.places_id AND detail.http_status // 100 = 2
    AND epoch_us(detail.requested_at) - epoch_us(searched.requested_at) BETWEEN 0 AND 7200000000
WHERE searched.places_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY searched.request_id ORDER BY detail.requested_at, detail.request_id) = 1
