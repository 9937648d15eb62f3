SELECT country, trial_count, location_count, last_ingested_at FROM country_counts
