SELECT provider_id, phone, website,
    if(regexp_full_match(national, '[2-9]\d{9}'), '+1' || national, NULL) AS phone_e164,
    if(regexp_full_match(host, '[a-z0-9-]+(\.[a-z0-9-]+)+'), host, NULL) AS site_host
FROM (
    SELECT *,
        regexp_replace(regexp_extract(phone, '^[^A-Za-z]*'), '\D', '', 'g') AS digits,
        if(len(digits) = 11 AND digits[1] = '1', digits[2:], digits) AS "national",
        regexp_replace(lower(trim(website, ' ')), '^https?://', '') AS address,
        regexp_replace(regexp_extract(address, '^[^/?#:]*'), '^www\.', '') AS host
    FROM {{current_providers}}
)
