"""Retention policy: move versions superseded before a cutoff from the store to its archive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from studylake.functions.dates import to_utc_timestamp_ntz
from studylake.history.versions import VERSION_ORDER
from studylake.ingest.store import RawStore


def expired_versions(raw: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Return the `id` of each version whose successor was ingested before the cutoff.

    These are all pre-cutoff versions except the latest per study, so the history needs no sorting.
    """
    before_cutoff = raw.filter(col("ingested_at") < to_utc_timestamp_ntz(cutoff))
    latest = before_cutoff.groupBy("nct_id").agg(
        F.max(struct(*VERSION_ORDER))["id"].alias("id")
    )
    return before_cutoff.select("id").join(latest, "id", "left_anti")


def apply_retention(store: RawStore, cutoff: datetime | str) -> int:
    """Archive the `expired_versions` and return their count. `store.moves()` records the move.

    Archived documents are never reloaded, and their IDs are never reused.
    """
    return store.archive(
        lambda raw: expired_versions(raw, cutoff), {"cutoff": str(cutoff)}
    )
