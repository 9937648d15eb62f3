SELECT *, count(*) OVER title AS study_count, min(nct_id) OVER title AS first_nct_id
FROM (SELECT nct_id, brief_title, lower(trim(brief_title, ' ')) AS title_key FROM current_versions)
WHERE title_key <> ''
WINDOW title AS (PARTITION BY title_key)
QUALIFY study_count > 1
