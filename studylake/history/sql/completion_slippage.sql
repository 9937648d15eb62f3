SELECT *, (last_planned - first_planned)::INTEGER AS slipped_days
FROM (
    SELECT nct_id, first(completion_day ORDER BY version_no) AS first_planned,
        last(completion_day ORDER BY version_no) AS last_planned
    FROM parsed_versions
    WHERE completion_day IS NOT NULL
    GROUP BY ALL
)
WHERE last_planned <> first_planned
