SELECT country, trial_count, location_count,
    round(100::DOUBLE * trial_count / nullif(sum(trial_count) OVER (), 0) * 100) / 100
        AS pct_of_trials
FROM country_counts
ORDER BY trial_count DESC, country
LIMIT 20
