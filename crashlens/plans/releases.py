"""Data handed to others: packages for counties, and person records that identify nobody."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import growing
from crashlens.operators.reports import current_reports
from crashlens.plans.profiles import person_master
from crashlens.sources import sinks
from crashlens.sources.tables import TABLE_NAMES, CrashTables, dedup_by_crash

DESCRIPTION = ("DRVR_ZIP", "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID")


def _coarser() -> dict[int, dict[str, Column]]:
    """For each level, the parts of a description that it changes."""
    zip3, decade = F.substring("DRVR_ZIP", 1, 3), (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")
    no_zip, no_age = F.lit(None).cast("string"), F.lit(None).cast("int")
    return {1: {}, 2: {"DRVR_ZIP": zip3, "PRSN_AGE": decade}, 3: {"DRVR_ZIP": no_zip, "PRSN_AGE": decade},
            4: {"DRVR_ZIP": no_zip, "PRSN_AGE": no_age}}


def public_persons(persons: DataFrame, k: int = 10) -> DataFrame:
    """Merged person records whose description at least ``k`` of those released with them share.

    ZIP and age are coarsened level by level; at each, all persons still held back whose
    description is common enough are released together. Persons still too rare at the last level are
    withheld. Levels are decided on distinct descriptions with their counts, of which there are
    only as many as ZIPs, ages and codes allow, so a common description is a single row there.
    """
    people = person_master(persons.select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", *DESCRIPTION, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID"))
    level = F.lit(None).cast("int")
    groups = people.groupBy(*DESCRIPTION).agg(F.count(F.lit(1)).alias("_n")).withColumn("LEVEL", level)
    for number, changes in _coarser().items():
        alike = Window.partitionBy(*[changes.get(c, F.col(c)) for c in DESCRIPTION])
        held_back = F.sum(F.when(F.col("LEVEL").isNull(), F.col("_n"))).over(alike)
        groups = groups.withColumn("_left", held_back).withColumn(
            "LEVEL", F.coalesce("LEVEL", F.when(F.col("_left") >= k, F.lit(number)))).drop("_left")
    chosen = groups.where("LEVEL IS NOT NULL").select("LEVEL", *[F.col(c).alias(f"_{c}") for c in DESCRIPTION])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DESCRIPTION]

    def shown(column: str) -> Column:
        value = F.col(column)
        for number, changes in _coarser().items():
            if column in changes:
                value = F.when(F.col("LEVEL") == number, changes[column]).otherwise(value)
        return value.alias(column)

    return people.join(chosen, same).select(
        "LEVEL", *[shown(c) for c in DESCRIPTION], "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID")


def public_person_release(persons: DataFrame, output_path: str, k: int = 10) -> DataFrame:
    """Write :func:`public_persons` to ``output_path`` and return it read back."""
    sinks.write_parquet(public_persons(persons, k), output_path)
    return persons.sparkSession.read.parquet(output_path)


# Quotes inside values are doubled, so backslashes stay as they are; values may hold line breaks.
_PACKAGE_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_PACKAGE_KEYS = ("PACKAGE_CNTY_ID", "TABLE_NAME")


def export_county_packages(tables: CrashTables, output_dir: str) -> str:
    """Write every county's rows of all extracts as CSV and return the export's folder.

    A crash belongs to the county of its current report; crashes without one go to the package of
    the null county. Each package is a folder, ``PACKAGE_CNTY_ID=<county>``, with one headered CSV
    dataset per table. An export has a folder of its own and counts from the moment
    ``<output_dir>/exports`` names it, once all packages are written. So it replaces the one before
    as a whole, a failed export changes nothing, and whoever still reads the old one can finish.

    Rows are dealt by county into files of even size, however large a county is. Files are
    compressed with gzip, which Spark and common tools read as they are.
    """
    now = dt.datetime.now(dt.timezone.utc)
    name = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{output_dir}/{name}"
    counties = current_reports(tables.raw("crashes"), ["CNTY_ID"]).select("CRASH_ID", F.col("CNTY_ID").alias(_PACKAGE_KEYS[0]))
    for table in TABLE_NAMES:
        # One shuffle by crash serves both the de-duplication and the join.
        rows = dedup_by_crash(tables.raw(table))
        packed = rows.join(growing(counties), "CRASH_ID", "left").hint("rebalance", _PACKAGE_KEYS[0])
        # As text, times keep their microseconds.
        as_text = [F.col(c).cast("string").alias(c) for c in rows.columns]
        packed.select(*as_text, _PACKAGE_KEYS[0], F.lit(table).alias(_PACKAGE_KEYS[1])).write.partitionBy(*_PACKAGE_KEYS).options(
            **_PACKAGE_CSV, compression="gzip").mode("append").csv(folder)
    tables.spark.createDataFrame([(name,)], "export string").write.mode("append").parquet(f"{output_dir}/exports")
    return folder


def current_export(spark: SparkSession, output_dir: str) -> str:
    """The folder of the newest complete export under ``output_dir``."""
    return f"{output_dir}/{spark.read.parquet(f'{output_dir}/exports').agg(F.max('export')).first()[0]}"


def packaged_rows(tables: CrashTables, folder: str, table: str) -> DataFrame:
    """All packages' rows of a table, with its own column types and ``PACKAGE_CNTY_ID``."""
    schema = tables.raw(table).schema
    text = ", ".join(f"`{field.name}` string" for field in schema)
    rows = tables.spark.read.options(**_PACKAGE_CSV, multiLine=True, emptyValue=sinks.EMPTY_TEXT, basePath=folder).schema(
        f"{text}, {_PACKAGE_KEYS[0]} int, {_PACKAGE_KEYS[1]} string").csv(f"{folder}/{_PACKAGE_KEYS[0]}=*/{_PACKAGE_KEYS[1]}={table}")
    return sinks.with_empty_texts(rows).select(*[F.col(field.name).cast(field.dataType) for field in schema], _PACKAGE_KEYS[0])


def county_package_export(tables: CrashTables, output_dir: str) -> DataFrame:
    """Export all packages; return the rows and crashes that each holds of each table, as read back."""
    export_county_packages(tables, output_dir)
    folder, counts = current_export(tables.spark, output_dir), None
    for table in TABLE_NAMES:
        if tables.raw(table).isEmpty():
            continue
        # By crash first: then no county's crashes need to be told apart in one task.
        crashes = packaged_rows(tables, folder, table).groupBy(_PACKAGE_KEYS[0], "CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
        part = crashes.groupBy(F.col(_PACKAGE_KEYS[0]).alias("CNTY_ID")).agg(
            F.sum("n").alias("ROWS_WRITTEN"), F.count(F.lit(1)).alias("CRASHES")).select(
            "CNTY_ID", F.lit(table).alias("TABLE_NAME"), "ROWS_WRITTEN", "CRASHES")
        counts = part if counts is None else counts.unionByName(part)
    empty = "CNTY_ID int, TABLE_NAME string, ROWS_WRITTEN long, CRASHES long"
    return tables.spark.createDataFrame([], empty) if counts is None else counts
