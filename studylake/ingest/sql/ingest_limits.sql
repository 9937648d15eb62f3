SELECT run_id, page_no, min(place_in_run) - 1 AS records_before, count(*) AS record_count,
    count(*) FILTER (place_in_run <= records) AS accepted
FROM hashed_records JOIN ingest_stop USING (run_id)
GROUP BY run_id, page_no
HAVING accepted > 0
