"""Writers and the shared output location of jobs.

Jobs write to a folder the caller names. When a runnable query needs a folder of its
own, :func:`run_folder` makes a fresh one under the folder the cluster configures in
``spark.checkpoint.dir`` (a shared file system on a cluster), so results never land on
one machine's local disk and no earlier run is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; set it to a folder on shared storage")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/crashlens-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


# Values are written and read exactly: Spark's CSV writer trims surrounding spaces unless
# told not to, which would change codes such as "Positive " or " 75012".
_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Spark's CSV reader takes a quoted empty field for null unless it is given a stand-in.
EMPTY_TEXT = "\ue000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV, replacing whatever the folder held.

    An empty result still gets a part file holding the header. Null is written as an
    empty field and an empty string as a quoted empty field, so both read back as they
    were.
    """
    df.write.mode("overwrite").option("header", True).options(**_EXACT).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headered CSV result back; every column is text unless ``schema`` is given."""
    reader = spark.read.option("header", True).options(**_EXACT, emptyValue=EMPTY_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    return with_empty_texts(reader.csv(path))


def with_empty_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with empty texts in place of their stand-in."""
    return rows.replace(EMPTY_TEXT, "")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
