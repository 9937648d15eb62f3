WITH presence AS (
    SELECT DISTINCT id, country
    FROM current_versions JOIN version_locations USING (id)
    WHERE country IS NOT NULL
), totals AS (
    SELECT country, count(*) AS country_trials FROM presence GROUP BY ALL
), pairs AS (
    SELECT country, condition_name, count(DISTINCT id) AS trial_count
    FROM presence JOIN version_conditions USING (id)
    WHERE condition_name IS NOT NULL
    GROUP BY ALL
)
SELECT country, condition_name,
    row_number() OVER (PARTITION BY country ORDER BY trial_count DESC, condition_name)::INTEGER
        AS place,
    trial_count, country_trials, 100::DOUBLE * trial_count / country_trials AS pct_of_country
FROM pairs JOIN totals USING (country)
QUALIFY place <= 5
