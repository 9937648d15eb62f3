WITH RECURSIVE titles AS (
    SELECT nct_id, unnest(['brief', 'official']) AS kind,
        nullif(lower(trim(unnest([brief_title, official_title]), ' ')), '') AS title
    FROM current_versions
), links AS (
    SELECT one.nct_id AS member, other.nct_id AS linked
    FROM titles AS one JOIN titles AS other USING (kind, title)
), reachable AS (
    SELECT nct_id, nct_id AS member FROM current_versions
    UNION
    SELECT nct_id, linked FROM reachable JOIN links USING (member)
)
SELECT nct_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY nct_id
