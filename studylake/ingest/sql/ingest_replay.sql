SELECT pass_no, if(pass_no = 1, documents, 0) AS inserted, records - inserted AS skipped,
    (SELECT coalesce(sum(pages), 0)::BIGINT FROM ingest_stop) AS pages,
    (SELECT count(*) FROM ingest_stop WHERE stop_reason = 'error') AS errors,
    documents AS stored_rows, studies AS stored_studies
FROM (
    SELECT unnest([1, 2]) AS pass_no, count(*) AS records,
        count(DISTINCT content_hash) AS documents, count(DISTINCT nct_id) AS studies
    FROM record_lineage
)
