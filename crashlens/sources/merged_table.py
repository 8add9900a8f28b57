"""Durable Parquet tables that batches are merged into.

Rows lie in buckets, such as ranges of ids. A merge reads only the buckets that its batch
touches, combines their rows with the batch's and writes them as a new version; a small log then
records (bucket, version, folder) of all of them at once. Readers take each bucket's newest
logged version, so a merge that fails half-way leaves the table as it was, and earlier versions
stay readable.

A stream passes the number of its micro-batch as the version. A batch that is replayed after a
stop finds its version in the log and changes nothing. One writer at a time may merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources import sinks

# So many arriving rows of a bucket are written by one task; more are dealt to several.
ROWS_PER_TASK = 250_000

# Rows whose bucket is null, such as those without an id.
NO_BUCKET = -1


def id_range(width: int = 100_000, column: str = "CRASH_ID") -> Column:
    """A bucket for every ``width`` consecutive ids."""
    return F.floor(F.col(column) / width).cast("long")


class MergedTable:
    """A table whose content is ``combine`` of all rows merged so far.

    ``combine`` reduces rows to the table's content and must take its own results as input, so
    that combining old content with a batch equals combining all rows at once; it may not leave a
    bucket without rows. ``bucket`` says where a row lies; rows that ``combine`` brings together
    must share it.
    """

    def __init__(self, spark: SparkSession, path: str, bucket: Column, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_versions"
        self.bucket = F.coalesce(bucket, F.lit(NO_BUCKET)).cast("long")
        self.combine = combine

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except Exception as err:  # the log does not exist before the first merge
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def latest_version(self) -> int:
        log = self._log()
        return 0 if log is None else int(log.agg(F.max("VERSION")).first()[0] or 0)

    def _read(self, buckets: Collection[int] | None, version: int | None) -> DataFrame | None:
        log = self._log()
        if log is None:
            return None
        if version is not None:
            log = log.where(F.col("VERSION") <= version)
        # One row per bucket: their number grows with the range of ids, not with the rows.
        newest = log.groupBy("BUCKET").agg(F.max(F.struct("VERSION", "FOLDER")).alias("newest")).collect()
        paths = [f"{self.path}/{row['newest']['FOLDER']}/BUCKET={row['BUCKET']}" for row in newest
                 if buckets is None or row["BUCKET"] in buckets]
        return self.spark.read.parquet(*sorted(paths)) if paths else None

    def current(self, version: int | None = None) -> DataFrame | None:
        """The table now, or as it was at ``version``; None if nothing was merged by then."""
        return self._read(None, version)

    def near(self, rows: DataFrame, version: int | None = None) -> DataFrame | None:
        """The content of the buckets that ``rows`` touch, now or at ``version``."""
        return self._read(self._touched(rows), version)

    def _touched(self, rows: DataFrame) -> dict[int, int]:
        """The buckets of ``rows`` and how many rows each gets."""
        return dict(rows.groupBy(self.bucket).agg(F.count(F.lit(1))).collect())

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge ``batch`` and return the table's version; nothing happens if ``version`` is there."""
        latest = self.latest_version()
        if version is not None and version <= latest:
            return latest
        # The reduced batch is read twice (touched buckets, merge).
        incoming = self.combine(batch).cache()
        try:
            touched = self._touched(incoming)
            if not touched:
                return latest
            existing = self._read(touched, None)
            merged = incoming if existing is None else self.combine(existing.unionByName(incoming.select(*existing.columns)))
            chosen = version or latest + 1
            folder = f"v{chosen:05d}-{uuid.uuid4().hex[:12]}"
            # A bucket may get any number of rows at once, such as all of a batch.
            pieces = 1 + max(touched.values()) // ROWS_PER_TASK
            piece = F.pmod(F.xxhash64(*merged.columns), F.lit(pieces))
            sinks.write_parquet(merged.withColumn("BUCKET", self.bucket).repartition("BUCKET", piece), f"{self.path}/{folder}",
                                partition_by=["BUCKET"])
        finally:
            incoming.unpersist()
        log = self.spark.createDataFrame([(int(b), chosen, folder) for b in sorted(touched)], "BUCKET long, VERSION int, FOLDER string")
        log.coalesce(1).write.mode("append").parquet(self.log_path)
        return chosen
