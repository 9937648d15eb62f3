SELECT id, payload_key,
    site ->> '$.facility' AS facility, site ->> '$.city' AS city,
    site ->> '$.state' AS state, site ->> '$.country' AS country,
    TRY_CAST(site ->> '$.geoPoint.lat' AS DOUBLE) AS latitude,
    TRY_CAST(site ->> '$.geoPoint.lon' AS DOUBLE) AS longitude
FROM (SELECT id, payload_key, unnest(locations) AS site FROM parsed_versions)
