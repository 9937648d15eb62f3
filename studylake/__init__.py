"""Spark jobs that store, flatten, monitor and analyse study registry documents."""

__version__ = "0.1.0"
