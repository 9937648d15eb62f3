WITH candidates AS (
    SELECT nct_id, content_hash, source, ingested_at, overall_status, phase, enrollment_count,
        NULL AS delivery_id
    FROM current_versions
    UNION ALL
    SELECT study_key, content_hash, source, received_at, overall_status, phase, enrollment_count,
        delivery_id
    FROM new_deliveries
)
SELECT nct_id,
    CASE
        WHEN delivery_id IS NULL THEN 'unchanged'
        WHEN nct_id IN (SELECT nct_id FROM raw_studies) THEN 'updated'
        ELSE 'inserted'
    END AS action,
    content_hash, source, ingested_at, overall_status, phase, enrollment_count
FROM candidates
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY ingested_at DESC, delivery_id DESC) = 1
