"""Explicit schemas for the input tables. Schemas are never inferred from files."""

# One row per stored version of a study. `nct_id` is the stored key, used for lookups; it can
# differ from the payload key inside `raw_json`, which the staging views report.
RAW_STUDIES = (
    "id bigint, nct_id string, source string, raw_json string, content_hash string, "
    "ingested_at timestamp_ntz"
)
RAW_COLUMNS = ("id", "nct_id", "source", "raw_json", "content_hash", "ingested_at")

# One row per ingestion run over the paginated API. A null limit means unlimited.
INGEST_RUNS = (
    "run_id bigint, source string, started_at timestamp_ntz, page_size int, "
    "max_studies int, max_pages int"
)

# One row per request in a run. Rows with the same `run_id` and `page_no` are duplicates.
API_PAGES = (
    "run_id bigint, page_no int, page_token string, requested_at timestamp_ntz, "
    "elapsed_ms int, http_status int, body string"
)

# Individual documents submitted by callers. Rows with the same `delivery_id` are duplicates.
STUDY_FEED = (
    "delivery_id bigint, nct_id string, source string, payload string, "
    "sent_at timestamp_ntz, received_at timestamp_ntz"
)

# The codes that the registry allows for `phase` and `overall_status`.
KNOWN_VALUES = "field_name string, known_value string"
