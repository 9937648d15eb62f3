SELECT *, 100::DOUBLE * reported_count / nullif(reported_count + overdue_count, 0) AS reporting_rate
FROM (
    SELECT sponsor_class, count(*) AS due_count,
        count(*) FILTER (has_results = 'true') AS reported_count,
        count(*) FILTER (has_results = 'false') AS overdue_count
    FROM current_versions JOIN json_extract USING (id)
    WHERE overall_status = 'COMPLETED' AND completion_day + INTERVAL 12 MONTH <= ingested_at
    GROUP BY ALL
)
