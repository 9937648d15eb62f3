SELECT study_key AS nct_id, delivery_id, coalesce(sent_at, received_at) AS event_at, source,
    overall_status, phase, enrollment_count
FROM judged_deliveries
WHERE study_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_key ORDER BY event_at DESC, delivery_id DESC) = 1
