SELECT intervention_type, trial_count, completed_count,
    round(100::DOUBLE * completed_count / pairs * 100) / 100 AS completion_rate
FROM (
    SELECT intervention_type, count(DISTINCT nct_id) AS trial_count, sum(pair_count) AS pairs,
        coalesce(sum(pair_count) FILTER (overall_status = 'COMPLETED'), 0)::BIGINT
            AS completed_count
    FROM intervention_study_join
    GROUP BY ALL
)
ORDER BY completion_rate DESC, intervention_type
