SELECT content_hash, id AS stored_id,
    if(lead(ingested_at) OVER versions < TIMESTAMP '2025-01-01', 'archived', 'kept') AS tier,
    nct_id, source, ingested_at
FROM raw_studies
WINDOW versions AS (PARTITION BY nct_id ORDER BY ingested_at, id)
UNION ALL
SELECT content_hash, NULL, 'added', nct_id, source, ingested_at FROM added_deliveries
