-- What one release of the five analytics says about each group.
SELECT 'trials_by_phase' AS query_name, study_type AS group_name, phase, trial_count,
    pct_of_total AS value
FROM trials_by_phase
UNION ALL
SELECT 'top_conditions', condition_name, NULL, trial_count, NULL FROM top_conditions
UNION ALL
SELECT 'interventions_completion_rate', intervention_type, NULL, trial_count, completion_rate
FROM interventions_completion_rate
UNION ALL
SELECT 'trials_by_country', country, NULL, trial_count, pct_of_trials FROM trials_by_country
UNION ALL
SELECT 'study_duration', study_type, phase, trial_count, avg_duration_months FROM study_duration
