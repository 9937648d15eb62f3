SELECT id, nct_id, version_no, ingested_at AS valid_from, replaced_at AS valid_to,
    replaced_at IS NULL AS is_current, overall_status
FROM parsed_versions
