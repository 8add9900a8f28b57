"""Calendar expressions over crash timestamps.

Crash timestamps are wall-clock local times without a zone (``TIMESTAMP_NTZ``); every
expression here works on the stored wall clock, so results never depend on the
session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import vocab

MICROS_PER_HOUR = 3_600_000_000


def year(col: str = "CRASH_TS") -> Column:
    return F.year(F.col(col)).cast("int")


def month(col: str = "CRASH_TS") -> Column:
    return F.month(F.col(col)).cast("int")


def calendar_date(col: str = "CRASH_TS") -> Column:
    return F.to_date(F.col(col))


def iso_weekday(col: str = "CRASH_TS") -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(F.col(col)) + 5) % 7 + 1).cast("int")


def hour(col: str = "CRASH_TS") -> Column:
    return F.hour(F.col(col)).cast("int")


def hours_between(start: str, end: str) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / MICROS_PER_HOUR


def age_band(col: str = "PRSN_AGE") -> Column:
    """Driver age band label; null for a null age or an age of 0 or less."""
    age = F.col(col)
    expr = None
    for label, lo, hi in vocab.AGE_BANDS:
        cond = (age >= max(lo, 1)) if hi is None else age.between(max(lo, 1), hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def as_timestamp(col: str) -> Column:
    """The wall-clock timestamp as Spark's ``TIMESTAMP`` type, for outputs that need it."""
    return F.col(col).cast("timestamp").alias(col)
