WITH spells AS (
    SELECT nct_id, version_no, ingested_at, overall_status
    FROM parsed_versions
    QUALIFY version_no = 1 OR overall_status IS DISTINCT FROM
        lag(overall_status) OVER (PARTITION BY nct_id ORDER BY version_no)
), moves AS (
    SELECT nct_id, lag(overall_status) OVER history AS from_status, overall_status AS to_status,
        epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER history AS microseconds
    FROM spells
    WINDOW history AS (PARTITION BY nct_id ORDER BY version_no)
)
SELECT from_status, to_status, count(*) AS transition_count,
    count(DISTINCT nct_id) AS study_count,
    sum(microseconds) / 1e6 / 86400 / count(*) AS avg_wait_days
FROM moves
WHERE microseconds IS NOT NULL
GROUP BY ALL
