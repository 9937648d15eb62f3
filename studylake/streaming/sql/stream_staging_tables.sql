SELECT id, payload_key AS nct_id, 1::BIGINT AS study_rows,
    coalesce(len(conditions), 0) AS condition_rows,
    coalesce(len(interventions), 0) AS intervention_rows,
    coalesce(len(locations), 0) AS location_rows
FROM parsed_versions
