WITH calendar AS (
    SELECT unnest(generate_series(min(ingested_at)::DATE, max(ingested_at), INTERVAL 1 DAY))::DATE
        AS ingest_date
    FROM raw_studies
), first_days AS (
    SELECT min(ingested_at)::DATE AS first_day FROM raw_studies GROUP BY nct_id
), days AS (
    SELECT ingest_date,
        (SELECT count(*) FROM raw_studies WHERE ingested_at::DATE = ingest_date) AS version_count,
        (SELECT count(*) FROM first_days WHERE first_day = ingest_date) AS new_studies,
        CASE WHEN row_number() OVER (ORDER BY ingest_date) > 7 THEN (
            SELECT count(*) / 7
            FROM raw_studies
            WHERE ingested_at::DATE BETWEEN ingest_date - 7 AND ingest_date - 1
        ) END AS baseline
    FROM calendar
)
SELECT *,
    CASE WHEN version_count > 2 * baseline THEN 'high' WHEN version_count < baseline / 2 THEN 'low'
    END AS alert
FROM days
