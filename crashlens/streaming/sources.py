"""Streaming sources and the run loops shared by the streaming jobs.

The checkpoint folder records which source files each micro-batch read. Spark's file sink also
logs which output files each batch committed, so a job stopped at any point and started again
loses no row and writes none twice. Tables that change are merged batch by batch instead, under
the batch's number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.tables import apply_contract, contract_schema, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of extract ``name`` as they arrive under ``base_dir``.

    The extract may be a single file or a folder that receives new files; both are
    matched by a glob on ``<base_dir>/<name>.<fmt>``. Rows keep the contract's types.
    """
    path = table_path(base_dir, name, fmt)
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(contract_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return apply_contract(reader.format(fmt).load(pattern), name)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB; a resumed one keeps what it began with."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def run_until_caught_up(df: DataFrame, sink_path: str, checkpoint_path: str,
                        output_mode: str = "append") -> None:
    """Process everything available now into the Parquet sink, then stop.

    Starting again with the same paths later processes only what arrived since.
    """
    with _state_on_disk(df.sparkSession):
        query = (df.writeStream.format("parquet").outputMode(output_mode)
                 .option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True)
                 .start(sink_path))
        query.awaitTermination()


def merge_until_caught_up(df: DataFrame, checkpoint_path: str, merge: Callable[[DataFrame, int], object]) -> None:
    """Hand everything available now to ``merge`` in micro-batches, then stop.

    ``merge`` gets each batch with its number, counted from 1. After a stop, the last batch may
    come again with the same rows and number.
    """
    query = (df.writeStream.foreachBatch(lambda batch, number: merge(batch, number + 1) and None)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Committed rows of a file sink (files of unfinished batches are never read)."""
    return spark.read.parquet(sink_path)
