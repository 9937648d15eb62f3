SELECT relation_name,
    year(ingested_at)::INTEGER AS ingest_year, month(ingested_at)::INTEGER AS ingest_month,
    count(*) AS row_count, count(DISTINCT payload_key) AS study_count
FROM staged_rows JOIN raw_studies USING (id)
GROUP BY ALL
