SELECT delivery_id, study_key AS nct_id, content_hash,
    lag(delivery_id) OVER study AS previous_delivery_id,
    first_value(delivery_id) OVER content AS first_delivery_id
FROM hashed_deliveries
WHERE study_key IS NOT NULL
WINDOW study AS (PARTITION BY study_key ORDER BY received_at, delivery_id),
    content AS (PARTITION BY study_key, content_hash ORDER BY received_at, delivery_id)
QUALIFY content_hash <> lag(content_hash) OVER study AND first_delivery_id <> delivery_id
