SELECT payload_key AS nct_id, intervention_type, intervention_name, overall_status,
    count(*) AS pair_count
FROM version_interventions JOIN parsed_versions USING (payload_key)
GROUP BY ALL
