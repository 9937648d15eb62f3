WITH sites AS (
    SELECT id, facility, city, country
    FROM version_locations
    WHERE coalesce(facility, city, country) IS NOT NULL
), later AS (
    SELECT id, facility, city, country, nct_id
    FROM parsed_versions JOIN sites USING (id)
    WHERE previous_id IS NOT NULL
), earlier AS (
    SELECT version.id, facility, city, country, nct_id
    FROM parsed_versions AS version JOIN sites ON sites.id = previous_id
)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
