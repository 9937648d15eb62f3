SELECT place, study_type, shown AS phase, study_type || ' / ' || shown AS label,
    trial_count, avg_duration_months
FROM (
    SELECT *, if(phase NOT IN ('', 'NA'), phase, 'Unknown') AS shown,
        row_number() OVER (ORDER BY avg_duration_months DESC, study_type, phase)::INTEGER AS place
    FROM study_duration
    WHERE avg_duration_months IS NOT NULL
)
WHERE place <= 10
