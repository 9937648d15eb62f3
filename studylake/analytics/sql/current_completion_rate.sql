SELECT *, round(100::DOUBLE * completed_count / trial_count * 100) / 100 AS completion_rate
FROM (
    SELECT intervention_type, count(DISTINCT id) AS trial_count,
        count(DISTINCT id) FILTER (overall_status = 'COMPLETED') AS completed_count
    FROM current_versions JOIN version_interventions USING (id)
    GROUP BY ALL
)
