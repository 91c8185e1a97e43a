"""Time helpers: month keys, retention deadlines and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z, the
# bounds of the years 1 to 9999 in the proleptic Gregorian calendar.
MIN_EPOCH_MS = -62135596800000
END_EPOCH_MS = 253402300800000


def month_key(ts: Column) -> Column:
    """``year * 100 + month`` of a UTC instant, the partition value."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def to_millis(ts: Column) -> Column:
    return F.date_trunc("millisecond", ts)


def deadline(ts: Column, interval: str) -> Column:
    """The instant a row reaches an age, from its time truncated to seconds.

    Calendar intervals keep the day and time of day, and a day past the end
    of the target month clamps to its last day (2024-02-29 10:00 plus one
    year is 2025-02-28 10:00).
    """
    return F.date_trunc("second", ts) + F.expr(f"INTERVAL {interval}")


def epoch_millis_text(text: Column) -> Column:
    """Parse text holding an integer count of epoch milliseconds.

    Returns the UTC instant, or null unless the text is an optional minus
    sign and digits only, naming an instant in the years 1 to 9999.
    """
    digits = text.rlike(r"^-?[0-9]+\z")
    ms = F.when(digits, text.try_cast("bigint"))
    in_range = (ms >= F.lit(MIN_EPOCH_MS)) & (ms < F.lit(END_EPOCH_MS))
    return F.when(in_range, F.timestamp_millis(ms))
