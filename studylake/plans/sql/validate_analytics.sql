SELECT *, row_count = 0 AS is_empty
FROM (
    SELECT 'trials_by_phase' AS query_name, count(*) AS row_count FROM trials_by_phase
    UNION ALL SELECT 'top_conditions', count(*) FROM top_conditions
    UNION ALL SELECT 'interventions_completion_rate', count(*) FROM interventions_completion_rate
    UNION ALL SELECT 'trials_by_country', count(*) FROM trials_by_country
    UNION ALL SELECT 'study_duration', count(*) FROM study_duration
)
