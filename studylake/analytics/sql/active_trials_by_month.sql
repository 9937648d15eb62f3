WITH studies AS (
    SELECT study_type,
        date_trunc('month', start_day) AS first_month,
        date_trunc('month', completion_day) AS last_month
    FROM current_versions
    WHERE start_day <= completion_day
), months AS (
    SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS active
    FROM studies
)
SELECT study_type, active::DATE AS month_start, count(*) AS active_count,
    count(*) FILTER (active = first_month) AS started_count,
    count(*) FILTER (active = last_month) AS ended_count
FROM months
GROUP BY ALL
