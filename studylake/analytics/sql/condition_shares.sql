SELECT *,
    100::DOUBLE * trial_count / nullif(sum(trial_count) OVER (), 0) AS pct_of_total,
    rank() OVER (ORDER BY trial_count DESC) AS popularity_rank
FROM (
    SELECT condition_name, count(DISTINCT payload_key) AS trial_count
    FROM version_conditions
    GROUP BY ALL
)
