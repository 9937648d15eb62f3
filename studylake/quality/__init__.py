"""Data quality rules, duplicate detection and ingestion monitoring."""
