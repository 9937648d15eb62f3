-- The rows that the runs add to the store. Ids may have gaps, so only their order is stated.
SELECT row_number() OVER (ORDER BY arrival) AS id, record.nct_id, source, raw_json,
    record.content_hash, started_at AS ingested_at
FROM hashed_records AS record JOIN record_lineage USING (run_id, page_no, pos)
WHERE outcome = 'inserted'
