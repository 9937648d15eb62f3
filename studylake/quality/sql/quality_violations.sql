SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN payload_key IS NULL THEN 'missing_nct_id' END,
        CASE WHEN study_type IS NULL THEN 'missing_study_type' END,
        CASE WHEN overall_status IS NULL THEN 'missing_status' END,
        CASE WHEN enrollment_count > 100000 THEN 'enrollment_over_limit' END,
        CASE WHEN NOT start_day < completion_day THEN 'date_order' END,
        CASE WHEN phase IS NOT NULL AND phase NOT IN (
            SELECT known_value FROM known_values WHERE field_name = 'phase'
        ) THEN 'unknown_phase' END,
        CASE WHEN overall_status IS NOT NULL AND overall_status NOT IN (
            SELECT known_value FROM known_values WHERE field_name = 'overall_status'
        ) THEN 'unknown_status' END
    ]) AS rule_name, nct_id
    FROM parsed_versions
)
WHERE rule_name IS NOT NULL
