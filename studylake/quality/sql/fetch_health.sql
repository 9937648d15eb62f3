SELECT requested_at::DATE AS request_date, source, count(*) AS request_count,
    count(DISTINCT run_id) AS run_count, count(*) FILTER (envelope IS NULL) AS failure_count,
    coalesce(sum(json_array_length(envelope, '$.studies')), 0)::BIGINT AS record_count,
    avg(elapsed_ms) AS avg_elapsed_ms,
    list_sort(list(elapsed_ms))[(95 * count(elapsed_ms) + 99) // 100] AS p95_elapsed_ms
FROM page_envelopes LEFT JOIN ingest_runs USING (run_id)
GROUP BY 1, 2
