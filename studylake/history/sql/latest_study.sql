SELECT id, nct_id, source, raw_json, content_hash, ingested_at FROM current_versions
