SELECT id, payload_key, unnest(conditions) AS condition_name FROM parsed_versions
