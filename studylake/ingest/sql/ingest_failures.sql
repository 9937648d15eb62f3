SELECT stop.run_id, source, (pages + 1)::INTEGER AS failed_page,
    CASE
        WHEN page_no IS NULL THEN 'absent'
        WHEN http_status IS NULL AND elapsed_ms IS NULL THEN 'no_connection'
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE 'unreadable'
    END AS cause,
    http_status, CASE WHEN http_status >= 400 THEN body[:200] END AS detail,
    records AS accepted_records
FROM ingest_stop AS stop
JOIN ingest_runs USING (run_id)
LEFT JOIN (SELECT DISTINCT * FROM api_pages) AS page
    ON page.run_id = stop.run_id AND page_no = pages + 1
WHERE stop_reason = 'error'
