SELECT DISTINCT id, latitude, longitude
FROM current_versions JOIN version_locations USING (id)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
