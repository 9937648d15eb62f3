SELECT *,
    row_number() OVER (
        ORDER BY list_position(['PHASE1', 'PHASE2', 'PHASE3', 'PHASE4', 'Unknown'], phase), phase
    )::INTEGER AS place
FROM (
    SELECT if(phase NOT IN ('', 'NA'), phase, 'Unknown') AS phase, count(*) AS trial_count
    FROM parsed_versions
    GROUP BY 1
)
