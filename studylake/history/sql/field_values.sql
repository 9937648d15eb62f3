-- One row per version and core field, with the value as text.
SELECT id, field_name, field_value
FROM (
    SELECT id, payload_key AS nct_id, brief_title, official_title, study_type, overall_status,
        phase, enrollment_count::VARCHAR AS enrollment_count, start_date, completion_date,
        sponsor_name, sponsor_class, brief_summary
    FROM parsed_versions
) UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(* EXCLUDE (id))))
