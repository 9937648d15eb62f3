WITH failures AS (
    SELECT source, run_id, requested_at,
        requested_at - INTERVAL 30 MINUTE
            > lag(requested_at) OVER (PARTITION BY source ORDER BY requested_at) AS after_gap
    FROM page_envelopes LEFT JOIN ingest_runs USING (run_id)
    WHERE envelope IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY source ORDER BY requested_at) AS burst
    FROM failures
)
SELECT source, min(requested_at) AS first_at, max(requested_at) AS last_at,
    count(*) AS failure_count, count(DISTINCT run_id) AS run_count
FROM numbered
GROUP BY source, burst
