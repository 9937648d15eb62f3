SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count,
    count(DISTINCT nct_id) AS study_count, min(id) AS min_id, max(id) AS max_id,
    sum(strlen(raw_json))::BIGINT AS json_bytes
FROM raw_studies
GROUP BY ALL
