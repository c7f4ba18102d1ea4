"""Epoch-second rendering as Column expressions, independent of the session time zone.

An epoch is first turned into a zone-free UTC wall-clock value (``timestamp_ntz``) by adding
seconds to 1970-01-01; a target zone is applied with ``convert_timezone``. Formatting a
``timestamp_ntz`` never consults ``spark.sql.session.timeZone``, so results are the same in any
session. Epochs outside years 1 to 9999 (for example a millisecond value by mistake) give null
instead of an overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 UTC and of 9999-12-31 23:59:59 UTC: the range of years
# 1 to 9999 that dates can represent.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_FORMAT = "HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch(c: str | Column) -> Column:
    """The epoch as bigint when it lies within years 1 to 9999, else null."""
    e = _col(c).cast("bigint")
    return F.when(e.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), e)


def epoch_to_utc_ntz(c: str | Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an epoch in seconds; null when out of range."""
    epoch0 = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", valid_epoch(c), epoch0)


def epoch_to_local_ntz(c: str | Column, zone: str = "UTC") -> Column:
    """Wall-clock ``timestamp_ntz`` of an epoch in the IANA ``zone``."""
    utc = epoch_to_utc_ntz(c)
    if zone == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_to_datetime(c: str | Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch in ``zone``."""
    return F.date_format(epoch_to_local_ntz(c, zone), DATETIME_FORMAT)


def epoch_to_date(c: str | Column, zone: str = "UTC") -> Column:
    """Calendar date of an epoch in ``zone``."""
    return epoch_to_local_ntz(c, zone).cast("date")


def epoch_to_time(c: str | Column, zone: str = "UTC") -> Column:
    """24-hour ``HH:mm:ss`` time of day of an epoch in ``zone``."""
    return F.date_format(epoch_to_local_ntz(c, zone), TIME_FORMAT)


def epoch_to_hour(c: str | Column, zone: str = "UTC") -> Column:
    """Hour of day, 0 to 23, of an epoch in ``zone``."""
    return F.hour(epoch_to_local_ntz(c, zone))


def epoch_to_event_time(c: str | Column) -> Column:
    """The epoch as a Spark ``timestamp`` instant (for event-time windows and watermarks)."""
    return F.timestamp_seconds(valid_epoch(c))
