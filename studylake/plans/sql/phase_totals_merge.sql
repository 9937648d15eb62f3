SELECT study_type, phase, count(*) AS trial_count,
    count(*) FILTER (overall_status = 'COMPLETED') AS completed_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM parsed_versions
GROUP BY ALL
