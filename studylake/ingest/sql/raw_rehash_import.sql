SELECT id, new_hash, hash_ok,
    CASE WHEN new_hash IS NOT NULL
        THEN first_value(id) OVER (PARTITION BY new_hash ORDER BY ingested_at, id) END AS kept_id
FROM (
    SELECT id, ingested_at, hashed.content_hash AS new_hash,
        hashed.content_hash IS NOT DISTINCT FROM raw.content_hash AS hash_ok
    FROM raw_studies AS raw LEFT JOIN document_hashes AS hashed ON text = raw_json
)
QUALIFY NOT hash_ok OR kept_id IS DISTINCT FROM id
