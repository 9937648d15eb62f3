SELECT run_id, inserted, records - inserted AS skipped, records AS total_processed, pages,
    (stop_reason = 'error')::BIGINT AS errors,
    CASE WHEN stop_reason = 'error' THEN pages + 1 END::INTEGER AS failed_page
FROM (
    SELECT *,
        (SELECT count(*) FROM record_lineage WHERE run_id = run.run_id AND outcome = 'inserted')
            AS inserted
    FROM ingest_stop AS run
)
