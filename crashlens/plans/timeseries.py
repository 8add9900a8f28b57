"""Crash counts over time, place and conditions, from each crash's current report.

Every analysis here first reduces ``crashes`` to one report per crash (see
:mod:`crashlens.operators.reports`) with a map-side-combined aggregate, then attaches
per-crash facts (deaths, hit-and-run) that were themselves aggregated to one row per
crash before the join, so every join is one-to-one on CRASH_ID and no fan-out occurs.
Windows only ever run over aggregated rows (days or years of one county).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import calendar as C
from crashlens.functions import predicates as P
from crashlens.operators import reports
from crashlens.operators.joins import growing
from crashlens.operators.order_stats import exact_median
from crashlens.operators.proximity import followers

LATE_HOURS = 720.0


def killed_per_crash(persons: DataFrame) -> DataFrame:
    """Per crash, the distinct person rows with ``DEATH_CNT`` = 1 (``KILLED`` > 0)."""
    return (persons.where(P.is_killed()).dropDuplicates()
            .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("KILLED")))


def _with_deaths(current: DataFrame, persons: DataFrame) -> DataFrame:
    killed = killed_per_crash(persons)
    return (current.join(growing(killed), "CRASH_ID", "left")
            .withColumn("KILLED", F.coalesce(F.col("KILLED"), F.lit(0)).cast("long")))


def _dated(crashes: DataFrame) -> DataFrame:
    """Time and county of each crash's current report, where the time is known."""
    return reports.current_reports(crashes, ["CRASH_TS", "CNTY_ID"]).where(F.col("CRASH_TS").isNotNull())


def crashes_by_county_month(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Monthly crashes, fatal crashes and persons killed per county."""
    df = _with_deaths(_dated(crashes), persons)
    return (df.groupBy("CNTY_ID", C.year().alias("CRASH_YEAR"), C.month().alias("CRASH_MONTH"))
            .agg(F.count(F.lit(1)).alias("CRASHES"),
                 P.count_if(F.col("KILLED") > 0).alias("FATAL_CRASHES"),
                 F.sum("KILLED").cast("long").alias("PERSONS_KILLED")))


def hit_and_run_by_county_month(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Monthly share of crashes per county with a hit-and-run unit."""
    hnr = units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID").distinct().withColumn("_hnr", F.lit(1))
    df = _dated(crashes).join(growing(hnr), "CRASH_ID", "left")
    out = (df.groupBy("CNTY_ID", C.year().alias("CRASH_YEAR"), C.month().alias("CRASH_MONTH"))
           .agg(F.count(F.lit(1)).alias("CRASHES"), F.count("_hnr").alias("HNR_CRASHES")))
    return out.withColumn("HNR_SHARE", F.col("HNR_CRASHES") / F.col("CRASHES"))


def crash_hour_weekday_profile(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes and fatal crashes by weekday (1 = Monday) and hour of the stored local time."""
    df = _with_deaths(_dated(crashes), persons)
    return (df.groupBy(C.iso_weekday().alias("WEEKDAY"), C.hour().alias("HOUR"))
            .agg(F.count(F.lit(1)).alias("CRASHES"),
                 P.count_if(F.col("KILLED") > 0).alias("FATAL_CRASHES")))


def _fatal_share(df: DataFrame, *group: str) -> DataFrame:
    out = df.groupBy(*group).agg(F.count(F.lit(1)).alias("CRASHES"),
                                 P.count_if(F.col("KILLED") > 0).alias("FATAL_CRASHES"))
    return out.withColumn("FATAL_SHARE", F.col("FATAL_CRASHES") / F.col("CRASHES"))


def weather_light_severity(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Fatal-crash share by weather and light condition."""
    df = _with_deaths(reports.current_reports(crashes), persons)
    return _fatal_share(df, "WTHR_COND_ID", "LIGHT_COND_ID")


def speed_limit_fatality_rate(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Fatal-crash share by posted speed limit (-1 and null are groups of their own)."""
    df = _with_deaths(reports.current_reports(crashes, ["CRASH_SPEED_LIMIT"]), persons)
    return _fatal_share(df, "CRASH_SPEED_LIMIT")


def rolling_30day_deaths_by_county(crashes: DataFrame, persons: DataFrame, days: int = 30) -> DataFrame:
    """Persons killed per county and crash day, and over the ``days`` days ending that day."""
    df = _with_deaths(_dated(crashes).where(F.col("CNTY_ID").isNotNull()), persons)
    daily = (df.groupBy("CNTY_ID", C.calendar_date().alias("CRASH_DATE"))
             .agg(F.sum("KILLED").cast("long").alias("KILLED_DAY")))
    day_no = F.datediff(F.col("CRASH_DATE"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("CNTY_ID").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("KILLED_30D", F.sum("KILLED_DAY").over(w).cast("long"))


def yoy_crash_change_by_county(crashes: DataFrame) -> DataFrame:
    """Yearly crashes per county with the previous year's count and the change in percent."""
    df = _dated(crashes).where(F.col("CNTY_ID").isNotNull())
    yearly = df.groupBy("CNTY_ID", C.year().alias("CRASH_YEAR")).agg(F.count(F.lit(1)).alias("CRASHES"))
    w = Window.partitionBy("CNTY_ID").orderBy("CRASH_YEAR")
    prev_year = F.lag("CRASH_YEAR").over(w)
    prev = F.when(prev_year == F.col("CRASH_YEAR") - 1, F.lag("CRASHES").over(w))
    out = yearly.withColumn("PREV_CRASHES", prev.cast("long"))
    return out.withColumn(
        "CHANGE_PCT", 100.0 * (F.col("CRASHES") - F.col("PREV_CRASHES")) / F.col("PREV_CRASHES"))


def county_fatal_rank_by_year(crashes: DataFrame, persons: DataFrame, top: int = 10) -> DataFrame:
    """Per year, the counties with most fatal crashes ranked (ties share, gaps follow)."""
    df = _with_deaths(_dated(crashes).where(F.col("CNTY_ID").isNotNull()), persons).where(F.col("KILLED") > 0)
    counts = df.groupBy(C.year().alias("CRASH_YEAR"), "CNTY_ID").agg(F.count(F.lit(1)).alias("FATAL_CRASHES"))
    w = Window.partitionBy("CRASH_YEAR").orderBy(F.col("FATAL_CRASHES").desc())
    return (counts.withColumn("COUNTY_RANK", F.rank().over(w).cast("int"))
            .where(F.col("COUNTY_RANK") <= top))


def _first_report_lags(crashes: DataFrame) -> DataFrame:
    first = reports.first_reports(crashes, ["CNTY_ID", "CRASH_TS", "RPT_TS"]).where(F.col("CRASH_TS").isNotNull())
    return first.select(
        "CRASH_ID", "CNTY_ID", "CRASH_TS",
        F.timestamp_diff("MICROSECOND", F.col("CRASH_TS"), F.col("RPT_TS")).alias("LAG_MICROS"))


def report_lag_by_county(crashes: DataFrame) -> DataFrame:
    """Report lag per county: crashes, exact median and maximum lag in hours, late share."""
    lags = _first_report_lags(crashes)
    spark = crashes.sparkSession
    if spark.sparkContext.getCheckpointDir():
        lags = lags.checkpoint(eager=True)
    hours = F.col("LAG_MICROS").cast("double") / C.MICROS_PER_HOUR
    summary = lags.groupBy("CNTY_ID").agg(
        F.count(F.lit(1)).alias("CRASHES"),
        F.max(hours).alias("MAX_LAG_HOURS"),
        (P.count_if(hours > LATE_HOURS) / F.count(F.lit(1))).alias("LATE_SHARE"))
    medians = exact_median(lags, ["CNTY_ID"], "LAG_MICROS").select(
        F.col("CNTY_ID").alias("_cnty"), (F.col("median") / C.MICROS_PER_HOUR).alias("MEDIAN_LAG_HOURS"))
    out = summary.join(medians, summary["CNTY_ID"].eqNullSafe(medians["_cnty"]), "left")
    return out.select("CNTY_ID", "CRASHES", "MEDIAN_LAG_HOURS", "MAX_LAG_HOURS", "LATE_SHARE")


def late_report_share_by_month(crashes: DataFrame) -> DataFrame:
    """Share of crashes per crash month whose first report came over 30 days late."""
    lags = _first_report_lags(crashes)
    hours = F.col("LAG_MICROS").cast("double") / C.MICROS_PER_HOUR
    out = (lags.groupBy(C.year().alias("CRASH_YEAR"), C.month().alias("CRASH_MONTH"))
           .agg(F.count(F.lit(1)).alias("CRASHES"), P.count_if(hours > LATE_HOURS).alias("LATE_CRASHES")))
    return out.withColumn("LATE_SHARE", F.col("LATE_CRASHES") / F.col("CRASHES"))


def secondary_crashes(crashes: DataFrame, hours: float = 2.0, km: float = 5.0) -> DataFrame:
    """Pairs of crashes, the second later than the first by at most ``hours`` and within ``km``."""
    located = reports.current_reports(crashes, ["CRASH_TS", "LATITUDE", "LONGITUDE"]).where(
        F.col("CRASH_TS").isNotNull() & F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
        & ((F.col("LATITUDE") != 0.0) | (F.col("LONGITUDE") != 0.0)))
    timed = located.withColumn("_micros", reports.micros("CRASH_TS"))
    pairs = followers(timed, "CRASH_ID", "_micros", "LATITUDE", "LONGITUDE", round(hours * C.MICROS_PER_HOUR), km)
    return pairs.select(
        F.col("first").alias("PRIMARY_CRASH_ID"), F.col("second").alias("SECONDARY_CRASH_ID"),
        (F.col("micros_after") * 60 / C.MICROS_PER_HOUR).alias("MINUTES_AFTER"), F.col("km").alias("DISTANCE_KM"))


def _month_number(time: str) -> Column:
    return F.year(time) * 12 + F.month(time)


def late_report_completion(crashes: DataFrame, until: str = "2024-01-01") -> DataFrame:
    """Crashes per county and month as reported before ``until`` (the first of a month), and how many
    there will be once late reports are in.

    How much a month still grows is taken from older months of all counties: the growth from each
    age to the next, multiplied from the month's age upward (the chain ladder of insurers).
    """
    end = F.lit(f"{until} 00:00:00").cast(crashes.schema["RPT_TS"].dataType)
    ranked = reports.report_rank(crashes.columns, ["CRASH_TS", "CNTY_ID"])
    known = crashes.where(F.col("RPT_TS") < end).groupBy("CRASH_ID").agg(F.max(ranked).alias("_r"), F.min("RPT_TS").alias("_first")).select(
        F.col("_r.CNTY_ID").alias("CNTY_ID"), F.col("_r.CRASH_TS").alias("CRASH_TS"), "_first").where(
        F.col("CNTY_ID").isNotNull() & (F.col("CRASH_TS") < end))
    last = int(until[:4]) * 12 + int(until[5:7]) - 1
    counts = known.groupBy(
        "CNTY_ID", C.year().alias("CRASH_YEAR"), C.month().alias("CRASH_MONTH"), (F.lit(last) - _month_number("CRASH_TS")).alias("_age"),
        F.greatest(_month_number("_first") - _month_number("CRASH_TS"), F.lit(0)).alias("_delay")).agg(F.count(F.lit(1)).alias("_n"))
    # From here on one row for each age and delay in months, whatever the number of crashes.
    steps = counts.groupBy("_age", "_delay").agg(F.sum("_n").alias("_n")).where("_age > 0").withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_age") - 1)))
    growth = steps.groupBy("_step").agg(
        F.sum(F.expr("IF(_delay <= _step + 1, _n, 0)")).alias("_later"), F.sum(F.expr("IF(_delay <= _step, _n, 0)")).alias("_sooner"))
    upward = Window.partitionBy(F.lit(0)).orderBy(F.desc("_step"))
    factors = growth.select(F.col("_step").alias("_age"), F.product(
        F.coalesce(F.try_divide("_later", "_sooner"), F.lit(1.0))).over(upward).alias("_factor"))
    months = counts.groupBy("CNTY_ID", "CRASH_YEAR", "CRASH_MONTH", "_age").agg(F.sum("_n").alias("REPORTED"))
    return months.join(factors, "_age", "left").select(
        "CNTY_ID", "CRASH_YEAR", "CRASH_MONTH", "REPORTED", (F.col("REPORTED") * F.coalesce("_factor", F.lit(1.0))).alias("EXPECTED_FINAL"))
