-- Every landed record of a known run, in the order of arrival.
SELECT record.*, source, started_at,
    CASE WHEN nct_id IS NOT NULL THEN content_hash END AS content_hash,
    row_number() OVER (PARTITION BY run_id ORDER BY page_no, pos) AS place_in_run,
    row_number() OVER (ORDER BY started_at, run_id, page_no, pos) AS arrival
FROM landed_records AS record
JOIN ingest_runs USING (run_id)
LEFT JOIN document_hashes ON text = raw_json
