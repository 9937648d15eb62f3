SELECT id, start_day, completion_day, duration_months FROM parsed_versions
