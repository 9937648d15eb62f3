SELECT 'raw_studies' AS relation_name,
    ['id', 'nct_id', 'source', 'raw_json', 'content_hash', 'ingested_at'] AS column_names,
    count(*) AS row_count, count(DISTINCT nct_id) AS study_count
FROM raw_studies
UNION ALL
SELECT 'stg_studies',
    ['nct_id', 'brief_title', 'official_title', 'study_type', 'overall_status', 'phase',
     'enrollment_count', 'start_date', 'completion_date', 'sponsor_name', 'sponsor_class',
     'brief_summary', 'source', 'ingested_at'],
    count(*), count(DISTINCT nct_id)
FROM stg_studies
UNION ALL
SELECT 'stg_conditions', ['nct_id', 'condition_name'], count(*), count(DISTINCT nct_id)
FROM stg_conditions
UNION ALL
SELECT 'stg_interventions', ['nct_id', 'intervention_type', 'intervention_name'],
    count(*), count(DISTINCT nct_id)
FROM stg_interventions
UNION ALL
SELECT 'stg_locations',
    ['nct_id', 'facility', 'city', 'state', 'country', 'latitude', 'longitude'],
    count(*), count(DISTINCT nct_id)
FROM stg_locations
