SELECT content_hash, delivery_id, source, received_at,
    count(*) OVER content AS delivery_count,
    count(DISTINCT source) OVER content AS source_count,
    max(received_at) OVER content AS last_received_at
FROM hashed_deliveries
WHERE content_hash IS NOT NULL
WINDOW content AS (PARTITION BY content_hash)
QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY received_at, delivery_id) = 1
