WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(ingested_at)), max(ingested_at), INTERVAL 1 MONTH
    )) AS first_day
    FROM raw_studies
)
SELECT first_day::DATE AS month_start, overall_status, count(*) AS study_count
FROM months JOIN parsed_versions
    ON ingested_at < first_day + INTERVAL 1 MONTH
    AND (replaced_at IS NULL OR replaced_at >= first_day + INTERVAL 1 MONTH)
GROUP BY ALL
