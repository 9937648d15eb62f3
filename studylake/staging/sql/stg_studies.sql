SELECT payload_key AS nct_id, brief_title, official_title, study_type, overall_status, phase,
    enrollment_count, start_date, completion_date, sponsor_name, sponsor_class, brief_summary,
    source, ingested_at
FROM parsed_versions
