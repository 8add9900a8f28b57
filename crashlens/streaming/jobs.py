"""Structured Streaming jobs over arriving crash, person and charge rows.

Each ``run_*`` function processes everything that has arrived since its last run, then stops,
and returns the job's table. Run again with the same output folder, a job resumes where it
stopped. Jobs that only ever add rows write through the file sink. Jobs whose tables change
merge every micro-batch into :class:`MergedTable` tables; these record the batch's number, so a
batch that is replayed after a stop is not counted twice. What a batch changes is worked out
against the tables as they were before that batch, also when it is replayed.

Exact de-duplication over a stream keeps one state entry per distinct row. It uses the RocksDB
state store, which holds them on local disk and in checkpoints rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators import reports
from crashlens.sources.merged_table import MergedTable, id_range
from crashlens.sources.tables import dedup_by_crash
from crashlens.streaming.sources import merge_until_caught_up, read_sink, run_until_caught_up, stream_table

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def _paths(out_dir: str) -> tuple[str, str]:
    return f"{out_dir}/table", f"{out_dir}/_checkpoint"


def _as_timestamp(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("timestamp").alias(c) if t == "timestamp_ntz" else F.col(c)
                       for c, t in df.dtypes])


# Distinct rows ---------------------------------------------------------------------------


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each distinct arriving row once, however far apart its copies arrive."""
    return stream.dropDuplicates()


def run_ingest_crash_reports(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Append each distinct crash report once to a durable table; return the table."""
    sink, ckpt = _paths(out_dir)
    run_until_caught_up(distinct_rows(stream_table(spark, source_dir, "crashes")), sink, ckpt)
    return _as_timestamp(read_sink(spark, sink))


def run_dedup_persons(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Append each distinct person row once to the person table; return the table."""
    sink, ckpt = _paths(out_dir)
    run_until_caught_up(distinct_rows(stream_table(spark, source_dir, "primary_person")), sink, ckpt)
    return read_sink(spark, sink)


# Current report per crash ----------------------------------------------------------------


def current_state_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """The current report of every crash seen by a job."""
    return MergedTable(spark, f"{out_dir}/current", id_range(), reports.current_reports)


def run_current_crash_state(spark: SparkSession, source_dir: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving reports into the current-state crash table; return it."""
    state = current_state_table(spark, out_dir)
    stream = stream_table(spark, source_dir, "crashes", max_files_per_trigger=max_files_per_trigger)
    merge_until_caught_up(stream, f"{out_dir}/_checkpoint", state.merge)
    return _as_timestamp(_content(state, stream))


def _content(table: MergedTable, like: DataFrame) -> DataFrame:
    """The table, or no rows with the columns of ``like`` before anything has arrived."""
    current = table.current()
    return table.spark.createDataFrame([], like.schema) if current is None else current


def summed(*keys: str, count: str):
    """For tables of counts: add up what is known of each key."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(count).alias(count))


def county_day_changes(before: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """What arriving reports change in the crashes per (CNTY_ID, CRASH_DATE).

    A crash counts where its current report puts it: it is added there, and taken away from
    where its earlier report had put it.
    """
    new = reports.current_reports(arrived)
    old = new.limit(0) if before is None else before.join(new.select("CRASH_ID"), "CRASH_ID", "left_semi").select(*new.columns)
    placed = reports.current_reports(old.unionByName(new)).withColumn("CRASHES", F.lit(1)).unionByName(
        old.withColumn("CRASHES", F.lit(-1)))
    return placed.where(F.col("CRASH_TS").isNotNull()).groupBy("CNTY_ID", F.to_date("CRASH_TS").alias("CRASH_DATE")).agg(
        F.sum("CRASHES").alias("CRASHES")).where("CRASHES != 0")


def run_crash_counts_by_county_day(spark: SparkSession, source_dir: str, out_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the table of daily crashes per county current as reports and corrections arrive; return it."""
    state = current_state_table(spark, out_dir)
    month = F.year("CRASH_DATE") * 12 + F.month("CRASH_DATE")
    counts = MergedTable(spark, f"{out_dir}/counts", month, summed("CNTY_ID", "CRASH_DATE", count="CRASHES"))

    def merge(arrived: DataFrame, version: int) -> None:
        counts.merge(county_day_changes(state.near(arrived, version - 1), arrived), version)
        state.merge(arrived, version)

    stream = stream_table(spark, source_dir, "crashes", max_files_per_trigger=max_files_per_trigger)
    merge_until_caught_up(stream, f"{out_dir}/_checkpoint", merge)
    return _content(counts, county_day_changes(None, spark.createDataFrame([], stream.schema))).where("CRASHES > 0")


# Windowed counts with a lateness bound ---------------------------------------------------


def hourly_counts_watermarked(crashes: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Crashes per county and hour of CRASH_TS, each hour closed once ``lateness`` passed.

    The watermark trails the latest CRASH_TS seen by ``lateness``; a report whose crash
    hour is already closed is dropped, and a closed hour is emitted once, final. A crash
    re-reported within the bound is counted once (its first report).
    """
    timed = crashes.where(F.col("CRASH_TS").isNotNull()).withColumn(
        "EVENT_TS", F.col("CRASH_TS").cast("timestamp"))
    deduped = timed.withWatermark("EVENT_TS", lateness).dropDuplicatesWithinWatermark(["CRASH_ID"])
    counts = deduped.groupBy(F.window("EVENT_TS", "1 hour"), "CNTY_ID").agg(F.count(F.lit(1)).alias("CRASHES"))
    return counts.select("CNTY_ID", F.col("window.start").alias("HOUR_START"),
                         F.col("window.end").alias("HOUR_END"), "CRASHES")


def run_hourly_counts_watermarked(spark: SparkSession, source_dir: str, out_dir: str,
                                  lateness: str = "30 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the watermarked hourly counts; return the closed hours written so far."""
    sink, ckpt = _paths(out_dir)
    stream = stream_table(spark, source_dir, "crashes", max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(hourly_counts_watermarked(stream, lateness), sink, ckpt)
    return read_sink(spark, sink)


def late_report_monitor(crashes: DataFrame, late_hours: float = 720.0, lateness: str = "1 day") -> DataFrame:
    """Weekly arrivals of crash reports per county and how many came over 30 days late.

    Event time is the report's arrival (RPT_TS), so the watermark follows the stream
    itself and each Monday-to-Sunday week is emitted once, final, when the stream has
    moved ``lateness`` past its end. Exact duplicate reports are counted once.
    """
    arrived = crashes.withColumn("ARRIVED", F.col("RPT_TS").cast("timestamp"))
    distinct = arrived.withWatermark("ARRIVED", lateness).dropDuplicatesWithinWatermark()
    late = F.timestamp_diff("MICROSECOND", F.col("CRASH_TS"), F.col("RPT_TS")) > late_hours * 3_600_000_000
    weekly = distinct.groupBy(F.window("ARRIVED", "7 days", startTime="4 days"), "CNTY_ID").agg(
        F.count(F.lit(1)).alias("REPORTS"), F.count(F.when(late, F.lit(1))).alias("LATE_REPORTS"))
    return weekly.select("CNTY_ID", F.col("window.start").alias("WEEK_START"), F.col("window.end").alias("WEEK_END"),
                         "REPORTS", "LATE_REPORTS", (F.col("LATE_REPORTS") / F.col("REPORTS")).alias("LATE_SHARE"))


def run_late_report_monitor(spark: SparkSession, source_dir: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the weekly late-report monitor; return the closed weeks written so far."""
    sink, ckpt = _paths(out_dir)
    stream = stream_table(spark, source_dir, "crashes", max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(late_report_monitor(stream), sink, ckpt)
    return read_sink(spark, sink)


# Deaths ----------------------------------------------------------------------------------


def new_deaths(deaths: MergedTable, persons: DataFrame, version: int) -> DataFrame:
    """Killed person rows that arrive for the first time; exact duplicates are one."""
    killed = persons.where(P.is_killed()).distinct()
    before = deaths.near(killed, version - 1)
    return killed if before is None else killed.subtract(before.select(*killed.columns))


def killed_rows_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """The distinct killed person rows seen by a job."""
    return MergedTable(spark, f"{out_dir}/deaths", id_range(), DataFrame.distinct)


def run_fatal_crash_alerts(spark: SparkSession, source_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Raise an alert at a crash's first death and keep a table of killed counts per crash; return
    (alerts with the batch that raised them, killed counts)."""
    deaths = killed_rows_table(spark, out_dir)
    killed = MergedTable(spark, f"{out_dir}/killed", id_range(), summed("CRASH_ID", count="KILLED"))
    alerts = MergedTable(spark, f"{out_dir}/alerts", F.col("BATCH"), DataFrame.distinct)

    def merge(arrived: DataFrame, version: int) -> None:
        new = new_deaths(deaths, arrived, version).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("KILLED"))
        before = killed.near(new, version - 1)
        first = new if before is None else new.join(before, "CRASH_ID", "left_anti")
        alerts.merge(first.select("CRASH_ID", F.lit(version).alias("BATCH")), version)
        killed.merge(new, version)
        deaths.merge(arrived.where(P.is_killed()), version)

    stream = stream_table(spark, source_dir, "primary_person", max_files_per_trigger=max_files_per_trigger)
    merge_until_caught_up(stream, f"{out_dir}/_checkpoint", merge)
    none = spark.createDataFrame([], "CRASH_ID long, BATCH int, KILLED long")
    return _content(alerts, none.select("CRASH_ID", "BATCH")), _content(killed, none.select("CRASH_ID", "KILLED"))


def county_table(spark: SparkSession, crashes: DataFrame, out_dir: str) -> MergedTable:
    """The county of each crash's current report, stored by id range for look-ups."""
    counties = MergedTable(spark, f"{out_dir}/counties", id_range(), DataFrame.distinct)
    counties.merge(reports.current_reports(crashes, ["CNTY_ID"]), version=1)
    return counties


def run_running_deaths_by_county(spark: SparkSession, source_dir: str, crashes: DataFrame, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table of persons killed per county current; return it."""
    counties, deaths = county_table(spark, crashes, out_dir), killed_rows_table(spark, out_dir)
    totals = MergedTable(spark, f"{out_dir}/totals", F.lit(0), summed("CNTY_ID", count="KILLED"))

    def merge(arrived: DataFrame, version: int) -> None:
        new = new_deaths(deaths, arrived, version).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("KILLED"))
        known = counties.near(new)
        placed = new.withColumn("CNTY_ID", F.lit(None).cast("int")) if known is None else new.join(known, "CRASH_ID", "left")
        totals.merge(placed, version)
        deaths.merge(arrived.where(P.is_killed()), version)

    stream = stream_table(spark, source_dir, "primary_person", max_files_per_trigger=max_files_per_trigger)
    merge_until_caught_up(stream, f"{out_dir}/_checkpoint", merge)
    return _content(totals, spark.createDataFrame([], "CNTY_ID int, KILLED long"))


# Enrichment from a stored look-up --------------------------------------------------------

CHARGE_COLUMNS = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR")
UNIT_ENRICHMENT = ("VEH_MAKE_ID", "VEH_LIC_STATE_ID", "VEH_BODY_STYL_ID")


def unit_table(spark: SparkSession, units: DataFrame, out_dir: str) -> MergedTable:
    """The distinct unit rows, stored by id range for look-ups."""
    table = MergedTable(spark, f"{out_dir}/units", id_range(), dedup_by_crash)
    table.merge(units, version=1)
    return table


def enrich_charges(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Each charge with make, plate state and body style of its unit rows."""
    found = units.select(*UNIT_KEY, *UNIT_ENRICHMENT)
    return charges.select(*CHARGE_COLUMNS).join(found, UNIT_KEY, "left").select(*CHARGE_COLUMNS, *UNIT_ENRICHMENT)


def run_charge_enrichment(spark: SparkSession, source_dir: str, units: DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append enriched charges to a durable table; return it. Each micro-batch reads only the id
    ranges of units that its charges touch."""
    lookup = unit_table(spark, units, out_dir)
    enriched = MergedTable(spark, f"{out_dir}/table", F.col("BATCH"), lambda rows: rows)

    def merge(arrived: DataFrame, version: int) -> None:
        known = lookup.near(arrived)
        rows = enrich_charges(arrived, units.limit(0) if known is None else known)
        enriched.merge(rows.withColumn("BATCH", F.lit(version)), version)

    stream = stream_table(spark, source_dir, "charges", max_files_per_trigger=max_files_per_trigger)
    merge_until_caught_up(stream, f"{out_dir}/_checkpoint", merge)
    none = enrich_charges(spark.createDataFrame([], stream.schema), units.limit(0))
    return _content(enriched, none).select(*CHARGE_COLUMNS, *UNIT_ENRICHMENT)
