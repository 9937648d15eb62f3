"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from studylake.analytics import queries as analytics
from studylake.history import queries as history
from studylake.ingest import queries as ingest
from studylake.models import queries as models
from studylake.plans import queries as plans
from studylake.quality import queries as quality
from studylake.staging import queries as staging
from studylake.streaming import queries as streaming

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    ingest, staging, analytics, history, quality, plans, streaming, models
)
