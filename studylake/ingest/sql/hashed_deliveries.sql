SELECT delivery.*, content_hash
FROM judged_deliveries AS delivery LEFT JOIN document_hashes ON text = payload
