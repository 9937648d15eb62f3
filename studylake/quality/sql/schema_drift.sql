WITH RECURSIVE nodes AS (
    SELECT id, NULL::VARCHAR AS json_path, TRY_CAST(raw_json AS JSON) AS node
    FROM raw_studies
    WHERE json_type(TRY_CAST(raw_json AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT id, if(name IS NULL, json_path || '[]', concat_ws('.', json_path, name)), child
    FROM (
        SELECT id, json_path, unnest(json_keys(node)) AS name,
            unnest(if(json_type(node) = 'ARRAY', node -> '$[*]', node -> '$.*')) AS child
        FROM nodes
    )
), paths AS (
    SELECT json_path,
        CASE
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null')
        END AS json_type,
        count(DISTINCT id) AS version_count,
        min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
    FROM nodes JOIN raw_studies USING (id)
    WHERE json_path IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
    count(*) FILTER (json_type <> 'null') OVER (PARTITION BY json_path) > 1 AS has_type_conflict
FROM paths
