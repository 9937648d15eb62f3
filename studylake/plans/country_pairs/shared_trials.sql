-- How many studies each two countries have in common.
SELECT country_a, country_b, count(*) AS trial_count
FROM study_country_pairs
GROUP BY country_a, country_b;
