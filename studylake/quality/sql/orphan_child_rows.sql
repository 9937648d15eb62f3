SELECT relation_name, source, count(*) AS child_rows,
    count(*) FILTER (parent_key IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (parent_key IS NULL) AS orphan_versions
FROM staged_rows
JOIN raw_studies USING (id)
LEFT JOIN (SELECT DISTINCT nct_id AS parent_key FROM stg_studies) ON parent_key = payload_key
WHERE relation_name <> 'stg_studies'
GROUP BY ALL
