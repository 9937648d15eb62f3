SELECT delivery_id, source, verdict, study_key FROM judged_deliveries
