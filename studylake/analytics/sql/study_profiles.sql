SELECT nct_id, brief_title, overall_status, phase,
    coalesce(list_sort(list_distinct(conditions)), []) AS conditions,
    coalesce(list_sort(list_distinct([element ->> '$.type' FOR element IN interventions])), [])
        AS intervention_types,
    coalesce(list_sort(list_distinct([site ->> '$.country' FOR site IN locations])), [])
        AS countries,
    coalesce(len(locations), 0) AS location_count,
    version_no AS version_count,
    (SELECT min(ingested_at) FROM raw_studies WHERE nct_id = study.nct_id) AS first_ingested_at
FROM current_versions AS study
