SELECT *, rank() OVER (PARTITION BY country ORDER BY study_count DESC) AS country_rank
FROM (
    SELECT facility, city, country, count(DISTINCT id) AS study_count,
        count(DISTINCT id) FILTER (overall_status = 'RECRUITING') AS recruiting_count,
        count(DISTINCT sponsor_name) AS sponsor_count
    FROM current_versions JOIN version_locations USING (id)
    WHERE facility IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
)
