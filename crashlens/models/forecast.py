"""Forecast of monthly crashes per county."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import calendar as C
from crashlens.operators import reports

HISTORY_YEARS = 5


def county_crash_forecast(crashes: DataFrame, year: int = 2023, history_years: int = HISTORY_YEARS) -> DataFrame:
    """Expected crashes for each county and month of ``year``, from reports that came before it.

    A single county has too few crashes a month to show its own season, and last year's count
    of a month is mostly chance. So a county's level comes from all its months of the last
    ``history_years`` years, and the share of each calendar month from all counties together.
    """
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast(crashes.schema["RPT_TS"].dataType)
    known = reports.current_reports(crashes.where(F.col("RPT_TS") < start), ["CRASH_TS", "CNTY_ID"]).where(
        F.col("CRASH_TS").isNotNull() & F.col("CNTY_ID").isNotNull())
    counts = known.groupBy("CNTY_ID", C.year().alias("CRASH_YEAR"), C.month().alias("CRASH_MONTH")).agg(F.count(F.lit(1)).alias("CRASHES"))
    recent = F.col("CRASH_YEAR").between(year - history_years, year - 1)
    levels = counts.groupBy("CNTY_ID").agg(F.coalesce(F.sum(F.when(recent, F.col("CRASHES"))), F.lit(0)).alias("_level"))
    # A calendar month's share of a year's crashes: twelve rows.
    season = counts.where(recent).groupBy("CRASH_MONTH").agg(
        F.sum("CRASHES").alias("_crashes"), F.count_distinct("CRASH_YEAR").alias("_years"))
    everything = F.sum("_crashes").over(Window.partitionBy(F.lit(0)))
    season = season.select("CRASH_MONTH", (F.col("_crashes") / F.col("_years") / everything).alias("_share"))
    months = levels.select("CNTY_ID", "_level", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("CRASH_MONTH"))
    return months.join(season, "CRASH_MONTH", "left").select(
        "CNTY_ID", "CRASH_MONTH", F.coalesce(F.col("_level") * F.col("_share"), F.lit(0.0)).alias("EXPECTED_CRASHES"))
