-- The first usable delivery of each document that the store lacks.
SELECT *
FROM hashed_deliveries ANTI JOIN raw_studies USING (content_hash)
WHERE study_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY received_at, delivery_id) = 1
