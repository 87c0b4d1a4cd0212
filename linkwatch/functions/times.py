"""Send times as Paris wall-clock text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARIS = "Europe/Paris"
# Epoch values at or above this are milliseconds, below it seconds.
MS_THRESHOLD = 10**12


def epoch_instant(t: Column) -> Column:
    return F.when(t >= F.lit(MS_THRESHOLD), F.timestamp_millis(t)).otherwise(F.timestamp_seconds(t))


def paris_minute(t: Column) -> Column:
    """'yyyy-MM-dd HH:mm' in Europe/Paris civil time (zone rules give DST).

    Computed from UTC without a zoned timestamp, which would be read in the session's zone.
    """
    seconds = F.when(t >= F.lit(MS_THRESHOLD), F.floor(t / 1000)).otherwise(t).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.substring(F.convert_timezone(F.lit("UTC"), F.lit(PARIS), utc).cast("string"), 1, 16)


def epoch_seconds(ms: Column) -> Column:
    """Milliseconds -> seconds, rounding toward minus infinity."""
    return F.floor(ms / F.lit(1000)).cast("bigint")
