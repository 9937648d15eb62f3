SELECT payload_key AS nct_id, intervention_type, intervention_name FROM version_interventions
