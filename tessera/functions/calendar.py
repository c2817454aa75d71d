"""Calendar expressions on wall-clock (``timestamp_ntz``) times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.columns import col


def weekday_name(ts: str) -> Column:
    """English weekday name, e.g. ``Monday``."""
    return F.date_format(col(ts), "EEEE")


def day_of(ts: str) -> Column:
    """Calendar day of a timestamp, as DATE."""
    return F.to_date(col(ts))


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd[ HH:mm:ss]`` text (no time-zone shift)."""
    return F.lit(text).cast("timestamp_ntz")
