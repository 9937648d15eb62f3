SELECT payload_key AS nct_id, condition_name FROM version_conditions
