SELECT study_type, phase, count(*) AS trial_count,
    round(100::DOUBLE * count(*) / (SELECT count(*) FROM current_versions) * 100) / 100
        AS pct_of_total,
    sum(enrollment_count)::BIGINT AS total_enrollment
FROM current_versions
GROUP BY study_type, phase
