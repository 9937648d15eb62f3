SELECT condition_name, intervention_name, count(DISTINCT id) AS trial_count,
    count(DISTINCT id) FILTER (overall_status = 'COMPLETED') AS completed_count,
    count(DISTINCT id) FILTER (overall_status IN ('TERMINATED', 'WITHDRAWN')) AS stopped_count,
    count(DISTINCT sponsor_name) AS sponsor_count
FROM current_versions JOIN version_conditions USING (id) JOIN version_interventions USING (id)
WHERE condition_name IS NOT NULL AND intervention_name IS NOT NULL
GROUP BY ALL
