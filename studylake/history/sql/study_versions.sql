SELECT id, nct_id, source, raw_json, content_hash, ingested_at,
    row_number() OVER (ORDER BY ingested_at DESC, id DESC) AS recency
FROM raw_studies
WHERE nct_id = 'NCT20000000'
ORDER BY recency
