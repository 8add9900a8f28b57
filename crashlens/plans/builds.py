"""Table-building jobs: load, validate, merge, fact tables and the analysis report job.

These jobs persist what they build. Every intermediate that several later steps read is
written once to the caller's folder and read back, which cuts the lineage (a lost
executor recomputes from the written files, not from the raw extracts) and lets the
steps after it share one scan instead of repeating the de-duplication shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators import reports
from crashlens.operators.joins import growing
from crashlens.plans import analyses as A
from crashlens.plans import profiles
from crashlens.sources import sinks
from crashlens.sources.merged_table import MergedTable, id_range
from crashlens.sources.tables import (
    ANALYSIS_TABLES, KEYED_TABLES, CrashTables, contract_schema, dedup, read_table)

# ---------------------------------------------------------------------------------------
# Loading


def load_crash_tables(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet",
                      tables: Sequence[str] = ANALYSIS_TABLES) -> DataFrame:
    """Read each extract by column name, drop exact duplicates and write it as Parquet.

    Writes ``<output_dir>/<table>``; returns one row per table with the rows read and
    the rows kept. A missing extract fails the job before anything is written.
    """
    raws = {name: read_table(spark, input_dir, name, fmt) for name in tables}
    reports_ = []
    for name, raw in raws.items():
        path = f"{output_dir}/{name}"
        sinks.write_parquet(dedup(raw), path)
        read = raw.agg(F.count(F.lit(1)).alias("ROWS_READ")).withColumn("TABLE_NAME", F.lit(name))
        kept = (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("ROWS_KEPT"))
                .withColumn("TABLE_NAME", F.lit(name)))
        reports_.append(read.join(kept, "TABLE_NAME").select("TABLE_NAME", "ROWS_READ", "ROWS_KEPT"))
    out = reports_[0]
    for more in reports_[1:]:
        out = out.unionByName(more)
    return out


def clean_tables(spark: SparkSession, folder: str, tables: Sequence[str] = ANALYSIS_TABLES) -> CrashTables:
    """A bundle over clean tables written by :func:`load_crash_tables`."""
    frames = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    return CrashTables.from_frames(spark, frames, deduplicated=True)


# ---------------------------------------------------------------------------------------
# Validation

KEY_NULL = "KEY_NULL"
UNIT_NBR_RANGE = "UNIT_NBR_RANGE"
PRSN_NBR_RANGE = "PRSN_NBR_RANGE"
ORPHAN_CRASH = "ORPHAN_CRASH"
ORPHAN_UNIT = "ORPHAN_UNIT"

VALID = "valid"
QUARANTINE = "quarantine"

_UNIT_CHILDREN = ("primary_person", "charges", "endorsements", "restrictions")
_CRASH_CHILDREN = ("units", "damages")


def known_keys(crashes: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct crash ids of ``crashes`` and distinct unit keys of ``units``, each
    computed once and materialised, for the orphan checks of every child table."""
    crash_keys = crashes.select("CRASH_ID").distinct().withColumn("_known", F.lit(True))
    unit_keys = units.select("CRASH_ID", "UNIT_NBR").distinct().withColumn("_known", F.lit(True))
    if crashes.sparkSession.sparkContext.getCheckpointDir():
        return crash_keys.checkpoint(eager=True), unit_keys.checkpoint(eager=True)
    return crash_keys.cache(), unit_keys.cache()


def flag_rule_breaks(name: str, df: DataFrame, crash_keys: DataFrame, unit_keys: DataFrame) -> DataFrame:
    """``df`` with ``RULES``, the array of rules each row breaks (empty when none).

    Key rules: a null key part (KEY_NULL), UNIT_NBR or PRSN_NBR below 1, and orphans:
    units and damages rows without a crashes row, persons, charges, endorsements and
    restrictions rows without a units row. A null key never counts as an orphan.
    ``crash_keys`` and ``unit_keys`` come from :func:`known_keys`.
    """
    cols = df.columns
    checks = []
    key_null = F.col("CRASH_ID").isNull()
    if "UNIT_NBR" in cols:
        key_null = key_null | F.col("UNIT_NBR").isNull()
        checks.append(F.when(F.col("UNIT_NBR") < 1, F.lit(UNIT_NBR_RANGE)))
    if name == "primary_person":
        key_null = key_null | F.col("PRSN_NBR").isNull()
    checks.insert(0, F.when(key_null, F.lit(KEY_NULL)))
    if name in ("primary_person", "charges"):
        checks.append(F.when(F.col("PRSN_NBR") < 1, F.lit(PRSN_NBR_RANGE)))
    if name in _CRASH_CHILDREN:
        df = df.join(growing(crash_keys), "CRASH_ID", "left")
        checks.append(F.when(F.col("CRASH_ID").isNotNull() & F.col("_known").isNull(), F.lit(ORPHAN_CRASH)))
    if name in _UNIT_CHILDREN:
        df = df.join(growing(unit_keys), ["CRASH_ID", "UNIT_NBR"], "left")
        checks.append(F.when(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()
                             & F.col("_known").isNull(), F.lit(ORPHAN_UNIT)))
    rules = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return df.select(*cols, rules.alias("RULES"))


def validate_crash_extracts(spark: SparkSession, input_dir: str, output_dir: str,
                            fmt: str = "parquet", tables: Sequence[str] = KEYED_TABLES) -> DataFrame:
    """Check every extract row against the key rules and split valid rows from failures.

    Each table is written once to ``<output_dir>/<table>``, partitioned by ``STATUS``:
    the ``valid`` partition is the validated table, the ``quarantine`` one holds the
    failing rows, which carry ``TABLE_NAME`` and ``RULES``. Returns failing rows per
    (TABLE_NAME, RULE), computed from the written quarantine.
    """
    raws = {name: read_table(spark, input_dir, name, fmt) for name in tables}
    crashes = raws["crashes"] if "crashes" in raws else read_table(spark, input_dir, "crashes", fmt)
    units = raws["units"] if "units" in raws else read_table(spark, input_dir, "units", fmt)
    crash_keys, unit_keys = known_keys(crashes, units)
    summaries = []
    for name, df in raws.items():
        flagged = flag_rule_breaks(name, df, crash_keys, unit_keys).withColumn("TABLE_NAME", F.lit(name))
        status = F.when(F.size("RULES") > 0, F.lit(QUARANTINE)).otherwise(F.lit(VALID))
        path = f"{output_dir}/{name}"
        sinks.write_parquet(flagged.withColumn("STATUS", status), path, partition_by=["STATUS"])
        bad = _checked_rows(spark, output_dir, name).where(F.col("STATUS") == QUARANTINE)
        summaries.append(bad.select("TABLE_NAME", F.explode("RULES").alias("RULE")))
    out = summaries[0]
    for more in summaries[1:]:
        out = out.unionByName(more)
    return out.groupBy("TABLE_NAME", "RULE").agg(F.count(F.lit(1)).alias("BAD_ROWS"))


def _checked_rows(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The written rows of ``name``; the schema is given, as an empty extract leaves no file."""
    schema = T.StructType([*contract_schema(name).fields, T.StructField("RULES", T.ArrayType(T.StringType())),
                           T.StructField("TABLE_NAME", T.StringType()), T.StructField("STATUS", T.StringType())])
    return spark.read.schema(schema).parquet(f"{output_dir}/{name}")


def validated_rows(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Rows of ``name`` that broke no rule, as written by :func:`validate_crash_extracts`."""
    df = _checked_rows(spark, output_dir, name).where(F.col("STATUS") == VALID)
    return df.drop("STATUS", "RULES", "TABLE_NAME")


def quarantined_rows(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Rows of ``name`` that broke a rule, with ``TABLE_NAME`` and ``RULES``."""
    return _checked_rows(spark, output_dir, name).where(F.col("STATUS") == QUARANTINE).drop("STATUS")


# ---------------------------------------------------------------------------------------
# Crash tables that reports are merged into


class CrashStateTable(MergedTable):
    """The current report of every crash, updated by merging batches of reports.

    Merging keeps, per crash, the report with the greatest RPT_TS (ties settled on the other
    columns), which makes it idempotent and order-independent: re-applying a batch changes
    nothing and an older report never replaces a newer one.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_width: int = 100_000):
        super().__init__(spark, path, id_range(bucket_width), reports.current_reports)


class CrashHistoryTable(MergedTable):
    """Every version of every crash report with the time it was valid.

    A report that arrives out of order takes its place between its neighbours, whose validity
    is cut accordingly; re-applying a batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_width: int = 100_000):
        super().__init__(spark, path, id_range(bucket_width), reports.report_versions)

    def as_of(self, moment: str) -> DataFrame:
        """The crash table as it was at ``moment`` (a timestamp): each crash's valid report."""
        at = F.lit(moment).cast("timestamp_ntz")
        valid = self.current().where((F.col("RPT_TS") <= at) & (F.col("VALID_TO").isNull() | (F.col("VALID_TO") > at)))
        return valid.drop(*reports.VERSION_COLUMNS)


def merge_by_year(table: MergedTable, crashes: DataFrame) -> None:
    """Merge reports into ``table``, one batch for each year in which they arrived."""
    years = [r[0] for r in crashes.select(F.year("RPT_TS").alias("y")).where("y IS NOT NULL").distinct().orderBy("y").collect()]
    for year in years:
        # A range of arrival times reaches the scan; rows are stored in that order.
        start, end = (F.lit(f"{n:04d}-01-01 00:00:00").cast(crashes.schema["RPT_TS"].dataType) for n in (year, year + 1))
        table.merge(crashes.where((F.col("RPT_TS") >= start) & (F.col("RPT_TS") < end)))


# ---------------------------------------------------------------------------------------
# Fact tables


def crash_fact_build(tables: CrashTables, output_path: str) -> DataFrame:
    """Write the per-crash summary table to ``output_path`` and return it read back."""
    facts = profiles.crash_facts(tables.raw("crashes"), tables.clean("units"),
                                 tables.clean("primary_person"), tables.clean("charges"))
    sinks.write_parquet(facts, output_path)
    return tables.spark.read.parquet(output_path)


def person_vehicle_build(tables: CrashTables, output_path: str) -> DataFrame:
    """Write the person-vehicle table to ``output_path`` and return it read back."""
    pv = profiles.person_vehicles(tables.clean("primary_person"), tables.clean("units"))
    sinks.write_parquet(pv, output_path)
    return tables.spark.read.parquet(output_path)


def person_master_build(persons: DataFrame, output_dir: str) -> DataFrame:
    """Write one merged row per person to ``<output_dir>/persons`` and return it.

    All distinct copies of persons whose copies disagree go to ``<output_dir>/review``, with the
    columns in conflict, for someone to decide.
    """
    master = profiles.person_master(persons)
    sinks.write_parquet(master, f"{output_dir}/persons")
    written = persons.sparkSession.read.parquet(f"{output_dir}/persons")
    disputed = written.where(F.size("CONFLICTS") > 0).select(*profiles.PERSON_KEY, "CONFLICTS")
    sinks.write_parquet(dedup(persons).join(disputed, profiles.PERSON_KEY), f"{output_dir}/review")
    return written


def crash_case_file_build(tables: CrashTables, output_path: str) -> DataFrame:
    """Write one nested case file per crash to ``output_path`` and return them read back."""
    sinks.write_parquet(profiles.case_files(tables), output_path)
    return tables.spark.read.parquet(output_path)


# ---------------------------------------------------------------------------------------
# The ten-analysis report job

AnalysisFn = Callable[[CrashTables], DataFrame]

# Analysis name -> (number of its output folder, plan over clean tables).
ANALYSES: dict[str, tuple[int, AnalysisFn]] = {
    "multi_male_fatality_crashes": (1, lambda t: A.multi_male_fatality_crashes(t.persons)),
    "two_wheelers": (2, lambda t: A.two_wheelers(t.units)),
    "fatal_no_airbag_makes": (3, lambda t: A.fatal_no_airbag_makes(t.persons, t.units)),
    "licensed_hit_and_run": (4, lambda t: A.licensed_hit_and_run(t.persons, t.units)),
    "top_state_male_crashes": (5, lambda t: A.top_state_male_crashes(t.persons, t.units)),
    "casualty_makes_rank_band": (6, lambda t: A.casualty_makes_rank_band(t.persons, t.units)),
    "top_ethnicity_per_body_style": (7, lambda t: A.top_ethnicity_per_body_style(t.persons, t.units)),
    "alcohol_crash_zips": (8, lambda t: A.alcohol_crash_zips(t.persons, t.units)),
    "insured_heavy_damage_crashes": (9, lambda t: A.insured_heavy_damage_crashes(t.units, t.damages)),
    "speeding_makes": (10, lambda t: A.speeding_makes(t.units, t.charges, t.persons)),
}

DEFAULT_ANALYSES = tuple(ANALYSES)

REPORT_SCHEMA = T.StructType([
    T.StructField("RUN_ORDER", T.IntegerType(), False),
    T.StructField("ANALYSIS", T.StringType(), False),
    T.StructField("ROW_COUNT", T.LongType(), False),
])


def crash_report_job(spark: SparkSession, input_dir: str, output_dir: str,
                     analyses: Sequence[str] = DEFAULT_ANALYSES, fmt: str = "parquet",
                     work_dir: str | None = None) -> DataFrame:
    """Run the listed analyses in order and write each to ``<output_dir>/Analysis<N>``.

    Unknown names fail the job before anything is read or written. The four extracts
    are de-duplicated once and written to ``work_dir`` (default: a new folder under
    ``<output_dir>/_clean_tables`` for each run), and every analysis reads those clean
    tables. Each
    result is written once as headered CSV, replacing earlier output of that analysis,
    and its row count is taken from the written files. Returns (RUN_ORDER, ANALYSIS,
    ROW_COUNT), one row per list entry.
    """
    analyses = list(analyses)
    unknown = [a for a in analyses if a not in ANALYSES]
    if unknown:
        raise ValueError(f"unknown analyses {unknown}; known: {', '.join(ANALYSES)}")
    work_dir = work_dir or f"{output_dir}/_clean_tables/{uuid.uuid4().hex}"
    load_crash_tables(spark, input_dir, work_dir, fmt)
    tables = clean_tables(spark, work_dir)
    counts = []
    for order, name in enumerate(analyses, start=1):
        number, plan = ANALYSES[name]
        path = f"{output_dir}/Analysis{number}"
        sinks.write_csv(plan(tables), path)
        counts.append((order, name, sinks.read_csv(spark, path).count()))
    return spark.createDataFrame(counts, REPORT_SCHEMA)
