SELECT country, count(DISTINCT payload_key) AS trial_count, count(*) AS location_count,
    max(ingested_at) AS last_ingested_at
FROM version_locations JOIN raw_studies USING (id)
GROUP BY country
HAVING country IS NOT NULL
