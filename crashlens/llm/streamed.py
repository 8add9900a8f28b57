"""Digests of long ordered sequences, computed as the rows stream by."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def ordered_digests(rows: DataFrame, key: str, order: list[str], piece: str, separator: str) -> DataFrame:
    """(key, sha256): the lowercase hex SHA-256 of each key's pieces in ``order``, joined by
    ``separator``. However many rows a key has, a task holds one batch of them at a time.
    """
    between = separator.encode()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), pc.cast(batch.column(1), pa.binary()).to_pylist()):
                if digest is None or name != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = name, hashlib.sha256(text)
                else:
                    digest.update(between)
                    digest.update(text)
            yield table(done, batch.schema.field(0).type)
        if digest is not None:
            yield table([(current, digest.hexdigest())], batch.schema.field(0).type)

    def table(done: list, key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[0] for row in done], key_type), pa.array([row[1] for row in done], pa.string())], [key, "sha256"])

    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, piece).mapInArrow(
        hashed, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
