SELECT delivery_id, content_hash FROM hashed_deliveries
