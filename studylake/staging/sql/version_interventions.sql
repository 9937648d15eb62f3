SELECT id, payload_key,
    element ->> '$.type' AS intervention_type, element ->> '$.name' AS intervention_name
FROM (SELECT id, payload_key, unnest(interventions) AS element FROM parsed_versions)
