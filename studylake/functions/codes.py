"""Registry phase and status codes, with helpers to filter, normalize and sort them."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when

COMPLETED = "COMPLETED"
RECRUITING = "RECRUITING"
STOPPED_EARLY = ("TERMINATED", "WITHDRAWN")
INTERVENTIONAL = "INTERVENTIONAL"

# Display order of phases in reports. Unlisted codes sort last.
PHASE_ORDER = ("PHASE1", "PHASE2", "PHASE3", "PHASE4", "Unknown")
*NUMBERED_PHASES, UNKNOWN_PHASE = PHASE_ORDER


def has_status(*statuses: str) -> Column:
    """Check whether `overall_status` exactly matches one of the given codes."""
    return col("overall_status").isin(*statuses)


def normalize_phase(phase: Column) -> Column:
    """Map unreported phases (null, empty string or `NA`) to `UNKNOWN_PHASE`."""
    return when(phase.isNull() | phase.isin("", "NA"), UNKNOWN_PHASE).otherwise(phase)


def phase_sort_key(phase: Column) -> Column:
    """Return a sort key that follows `PHASE_ORDER` and puts unlisted phases last."""
    position = array_position(lit(list(PHASE_ORDER)), phase)
    return when(position > 0, position).otherwise(len(PHASE_ORDER) + 1)
