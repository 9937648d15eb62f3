-- The countries in which each study has had a site, in any of its versions.
CREATE OR REPLACE TEMPORARY VIEW study_countries AS
SELECT DISTINCT nct_id, country
FROM stg_locations
WHERE nct_id IS NOT NULL AND country IS NOT NULL;
