-- Each run is walked one page at a time until it has a reason to stop.
WITH RECURSIVE walk AS (
    SELECT run_id, max_pages, max_studies, 0::BIGINT AS pages, 0::BIGINT AS records,
        false AS saw_last_page, NULL::VARCHAR AS stop_reason
    FROM ingest_runs
    UNION ALL
    SELECT run_id, max_pages, max_studies,
        if(reason IS NULL, pages + 1, pages),
        if(reason IS NULL, least(records + record_count, max_studies), records),
        coalesce(next_page_token, '') = '',
        reason
    FROM (
        SELECT walk.*, record_count, next_page_token,
            CASE
                WHEN saw_last_page THEN 'last_page'
                WHEN pages >= max_pages THEN 'max_pages'
                WHEN records >= max_studies THEN 'max_studies'
                WHEN page_state = 'empty' THEN 'empty_page'
                WHEN page_state IS DISTINCT FROM 'ok' THEN 'error'
            END AS reason
        FROM walk LEFT JOIN page_scan AS page ON page.run_id = walk.run_id AND page_no = pages + 1
        WHERE stop_reason IS NULL
    )
)
SELECT run_id, pages, records, stop_reason FROM walk WHERE stop_reason IS NOT NULL
