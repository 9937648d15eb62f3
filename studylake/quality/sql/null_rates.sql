SELECT *, null_count / row_count AS null_rate
FROM (
    SELECT date_trunc('month', ingested_at)::DATE AS month_start, source, field_name,
        count(*) AS row_count, count(*) FILTER (field_value IS NULL) AS null_count
    FROM field_values JOIN raw_studies USING (id)
    GROUP BY ALL
)
