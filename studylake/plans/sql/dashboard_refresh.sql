WITH ranked AS (
    SELECT 'completion' AS panel, intervention_type AS label, completion_rate AS amount
    FROM interventions_completion_rate
    UNION ALL SELECT 'conditions', condition_name, trial_count FROM top_conditions
    UNION ALL SELECT 'countries', country, trial_count FROM trials_by_country
)
SELECT 'overview' AS panel, unnest([1, 2, 3, 4, 5]) AS place,
    unnest(['total_studies', 'completed_studies', 'completed_pct', 'total_conditions',
            'total_countries']) AS label,
    unnest([total_studies, completed_studies, completed_pct, total_conditions, total_countries])
        AS amount
FROM overview_metrics
UNION ALL SELECT 'phases', place, phase, trial_count FROM phase_summary
UNION ALL SELECT 'durations', place, label, avg_duration_months FROM longest_durations
UNION ALL
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY amount DESC, label)::INTEGER AS place,
    label, amount
FROM ranked
QUALIFY place <= 10
