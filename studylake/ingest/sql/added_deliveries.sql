-- The rows that the feed adds to the store. Ids may have gaps, so only their order is stated.
SELECT row_number() OVER (ORDER BY received_at, delivery_id) AS id, study_key AS nct_id, source,
    payload AS raw_json, content_hash, received_at AS ingested_at
FROM new_deliveries
