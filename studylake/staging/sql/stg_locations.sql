SELECT payload_key AS nct_id, facility, city, state, country, latitude, longitude
FROM version_locations
