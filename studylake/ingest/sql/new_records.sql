SELECT delivery_id, study_key AS nct_id, source, content_hash, received_at AS ingested_at
FROM new_deliveries
