SELECT * FROM parsed_versions WHERE replaced_at IS NULL
