SELECT count(*) AS raw_count, count(DISTINCT nct_id) AS unique_study_count FROM raw_studies
