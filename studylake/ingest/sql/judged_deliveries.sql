SELECT delivery.*, document.* EXCLUDE (text),
    CASE
        WHEN text IS NULL THEN 'unreadable'
        WHEN nct_id IS NOT NULL THEN 'supplied'
        WHEN payload_key IS NOT NULL THEN 'payload'
        ELSE 'no_key'
    END AS verdict,
    CASE WHEN text IS NOT NULL THEN coalesce(nct_id, payload_key) END AS study_key
FROM (SELECT DISTINCT * FROM study_feed) AS delivery
LEFT JOIN parsed_documents AS document ON text = payload
