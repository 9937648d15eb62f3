SELECT sponsor_class, count(*) AS version_count, count(DISTINCT nct_id) AS study_count
FROM stg_studies
WHERE overall_status = 'RECRUITING' AND nct_id IN (SELECT nct_id FROM stg_locations)
GROUP BY ALL
