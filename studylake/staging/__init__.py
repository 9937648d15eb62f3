"""Flattened, typed relations over the stored JSON documents."""
