-- Each two countries of a study. Pairing within its list reads the documents once, unlike a join.
CREATE OR REPLACE TEMPORARY VIEW study_country_pairs AS
SELECT nct_id, country_a, country_b
FROM (SELECT nct_id, collect_list(country) AS countries FROM study_countries GROUP BY nct_id)
LATERAL VIEW explode(countries) AS country_a
LATERAL VIEW explode(countries) AS country_b
WHERE country_a < country_b;
