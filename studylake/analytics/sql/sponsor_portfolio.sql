SELECT sponsor_name, sponsor_class, count(*) AS study_count,
    count(*) FILTER (overall_status = 'COMPLETED') AS completed_count,
    sum(enrollment_count)::BIGINT AS total_enrollment,
    median(enrollment_count::DOUBLE) AS median_enrollment,
    len(list_distinct(flatten(list(conditions)))) AS condition_count,
    len(list_distinct(flatten(list([site ->> '$.country' FOR site IN locations]))))
        AS country_count
FROM current_versions
GROUP BY sponsor_name, sponsor_class
