SELECT *,
    round(100::DOUBLE * trial_count / (SELECT count(*) FROM raw_studies) * 100) / 100
        AS pct_of_total
FROM (SELECT study_type, phase, count(*) AS trial_count FROM parsed_versions GROUP BY ALL)
ORDER BY trial_count DESC, study_type, phase
