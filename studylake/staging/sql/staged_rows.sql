-- The version and payload key of every row of the four staging relations.
SELECT 'stg_studies' AS relation_name, id, payload_key FROM parsed_versions
UNION ALL SELECT 'stg_conditions', id, payload_key FROM version_conditions
UNION ALL SELECT 'stg_interventions', id, payload_key FROM version_interventions
UNION ALL SELECT 'stg_locations', id, payload_key FROM version_locations
