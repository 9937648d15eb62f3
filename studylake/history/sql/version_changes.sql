SELECT id, field_name, nct_id, previous_id, ingested_at AS changed_at,
    lag(field_value) OVER (PARTITION BY nct_id, field_name ORDER BY version_no) AS old_value,
    field_value AS new_value
FROM parsed_versions JOIN field_values USING (id)
WHERE field_name <> 'nct_id'
QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
