"""Ingest documents into the append-only raw table, storing each distinct document exactly once."""
