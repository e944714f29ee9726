"""Date and timestamp expressions for partitioning and time bucketing."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PARTITION_COLUMNS = ("year", "month", "day")


def derive_date_partitions(date: Column | str) -> dict[str, Column]:
    """Return zero-padded ``year``, ``month`` and ``day`` columns; all null for a null date."""
    return {
        "year": F.lpad(F.year(date).cast("string"), 4, "0"),
        "month": F.lpad(F.month(date).cast("string"), 2, "0"),
        "day": F.lpad(F.day(date).cast("string"), 2, "0"),
    }


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` converts through the session time zone, which would shift hours in a DST gap.
    """
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
