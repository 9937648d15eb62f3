SELECT study_type, phase, count(*) AS trial_count,
    round(avg(duration_months) * 10) / 10 + 0 AS avg_duration_months,
    min(duration_months) AS min_duration_months, max(duration_months) AS max_duration_months
FROM parsed_versions
WHERE start_date IS NOT NULL AND completion_date IS NOT NULL
GROUP BY ALL
ORDER BY avg_duration_months DESC, study_type, phase
