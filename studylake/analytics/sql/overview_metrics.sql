SELECT total_studies, completed_studies,
    round_even(completed_studies / nullif(total_studies, 0) * 100, 0) AS completed_pct,
    (SELECT count(DISTINCT condition_name) FROM version_conditions) AS total_conditions,
    (SELECT count(DISTINCT country) FROM version_locations) AS total_countries
FROM (
    SELECT count(*) AS total_studies,
        count(*) FILTER (overall_status = 'COMPLETED') AS completed_studies
    FROM parsed_versions
)
