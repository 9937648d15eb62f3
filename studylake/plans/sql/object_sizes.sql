-- What a refresh reports when `raw_studies` is the store after its ingestion.
SELECT if(relation_name = 'raw_studies', 'ingest', 'staging') AS stage,
    relation_name AS object_name, row_count, row_count = 0 AS is_empty
FROM staging_views
UNION ALL
SELECT 'analytics', * FROM validate_analytics
