"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    pmod,
    regexp_extract,
    replace,
    trunc,
    year,
)

# Year, month and day separated by hyphens or slashes, followed by a time or trailing spaces.
_FULL_DATE = r"(?s)\A *((?!0000)\d{4}[-/]\d\d?[-/]\d\d?)(?:[T ]\d\d:.*| *)\z"


def parse_day(text: Column) -> Column:
    """Parse a string as a date, returning null for partial or invalid dates.

    A plain cast would silently default the partial date `2021-03` to March 1.
    """
    return replace(regexp_extract(text, _FULL_DATE, 1), lit("/"), lit("-")).try_cast(
        "date"
    )


def month_number(moment: Column) -> Column:
    """Return the number of months since the start of year 0, for month arithmetic and ranges."""
    date_col = moment.cast("date")
    return year(date_col) * 12 + F.month(date_col) - 1


def month_number_to_date(month: Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return make_date(floor(month / 12).cast("int"), pmod(month, lit(12)) + 1, lit(1))


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def month_diff(start: Column, end: Column) -> Column:
    """Return the signed number of month boundaries crossed: January 31 to February 1 is one."""
    return (month_number(end) - month_number(start)).cast("bigint")


def hour_start(moment: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(moment))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds elapsed between two `timestamp_ntz` values, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def to_utc_timestamp_ntz(moment: datetime | str) -> Column:
    """Return a UTC `timestamp_ntz` literal, as the tables use. Naive input is treated as UTC."""
    moment = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")
