"""Choosing one report per crash among re-reports.

A crash can be reported several times: exact duplicates, and corrected re-reports with
a later ``RPT_TS``. The *current* report is the one received last; the *first* report is
the one received first. Both are picked with a single hash aggregate over a struct, not a
sorted window: ``max(struct(...))`` compares fields left to right with nulls lowest, it
is associative and idempotent, so Spark combines it map-side before the shuffle and a
crash with thousands of re-reports never needs its rows in one place. The same
property makes merging batches of reports order-independent and repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields that settle ties between reports with the same RPT_TS, in order.
TIE_BREAK = (
    "CRASH_TS", "CNTY_ID", "CRASH_SPEED_LIMIT", "LATITUDE", "LONGITUDE", "CITY_NAME",
    "WTHR_COND_ID", "LIGHT_COND_ID",
)


def _ordered_fields(columns: Sequence[str], needed: Sequence[str] | None = None) -> list[str]:
    """Report columns in ranking order, up to the last one in ``needed``.

    Columns ranked after those needed can't change which values these take, so they need
    not be read or shuffled.
    """
    head = ["RPT_TS"] + [c for c in TIE_BREAK if c in columns]
    fields = head + [c for c in columns if c not in head and c != "CRASH_ID"]
    if needed is None:
        return fields
    return fields[:1 + max((fields.index(c) for c in needed if c != "CRASH_ID"), default=0)]


def report_rank(columns: Sequence[str], needed: Sequence[str] | None = None) -> Column:
    """The struct whose maximum is the current report."""
    return F.struct(*_ordered_fields(columns, needed))


def current_reports(crashes: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """One row per CRASH_ID: its report with the greatest RPT_TS.

    Ties on RPT_TS go to the greatest (CRASH_TS, CNTY_ID, CRASH_SPEED_LIMIT, LATITUDE,
    LONGITUDE, CITY_NAME, WTHR_COND_ID, LIGHT_COND_ID), nulls lowest; exact duplicates
    are one row. Columns and their order are those of ``crashes``, or CRASH_ID and
    ``needed``, which reads fewer columns.
    """
    cols = crashes.columns if needed is None else ["CRASH_ID", *needed]
    best = crashes.groupBy("CRASH_ID").agg(F.max(report_rank(crashes.columns, needed)).alias("_r"))
    return best.select(*[F.col(c if c == "CRASH_ID" else f"_r.{c}").alias(c) for c in cols])


def first_reports(crashes: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """One row per CRASH_ID: its report with the smallest RPT_TS.

    Among reports sharing that RPT_TS, the one with the earliest non-null CRASH_TS wins;
    remaining ties are settled like :func:`current_reports` (greatest CNTY_ID,
    CRASH_SPEED_LIMIT, ... with nulls lowest), so the most complete report is chosen
    and the result is deterministic. Times are negated as microseconds so that one
    ``max`` aggregate does the whole choice.
    """
    cols = crashes.columns if needed is None else ["CRASH_ID", *needed]
    rest = [c for c in _ordered_fields(crashes.columns, needed) if c not in ("RPT_TS", "CRASH_TS")]
    key = F.struct(
        (-micros("RPT_TS")).alias("_rpt"), F.col("CRASH_TS").isNotNull().alias("_has_ts"),
        (-micros("CRASH_TS")).alias("_ts"), *[F.col(c) for c in rest],
        F.col("RPT_TS"), F.col("CRASH_TS"))
    best = crashes.groupBy("CRASH_ID").agg(F.max(key).alias("_r"))
    return best.select(*[F.col(c if c == "CRASH_ID" else f"_r.{c}").alias(c) for c in cols])


VERSION_COLUMNS = ("VERSION_NBR", "VALID_TO")


def report_versions(crashes: DataFrame) -> DataFrame:
    """Every version of each crash report: one row per (CRASH_ID, RPT_TS).

    Ties are settled as in :func:`current_reports`. ``VERSION_NBR`` counts a crash's versions
    from 1 in RPT_TS order; ``VALID_TO`` is the next version's RPT_TS, null for the last. The
    result can be given back together with further reports: numbers and spans are then
    computed anew.
    """
    cols = [c for c in crashes.columns if c not in VERSION_COLUMNS]
    rest = [c for c in _ordered_fields(cols) if c != "RPT_TS"]
    chosen = crashes.groupBy("CRASH_ID", "RPT_TS").agg(F.max(F.struct(*rest)).alias("_r"))
    versions = Window.partitionBy("CRASH_ID").orderBy("RPT_TS")
    return chosen.select(
        *[F.col(f"_r.{c}" if c in rest else c).alias(c) for c in cols],
        F.row_number().over(versions).alias("VERSION_NBR"), F.lead("RPT_TS").over(versions).alias("VALID_TO"))


def micros(col: str) -> Column:
    """A wall-clock time as microseconds since 1970."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(col).cast("timestamp_ntz"))
