WITH sited AS (SELECT DISTINCT nct_id, country FROM stg_locations)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS trial_count
FROM sited AS a JOIN sited AS b ON a.nct_id = b.nct_id AND a.country < b.country
GROUP BY ALL
