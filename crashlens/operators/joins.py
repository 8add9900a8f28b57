"""Joins whose small side is broadcast only after its size is checked.

A broadcast copies one side to every executor, so it is safe only for a side whose size
is known to be small. ``join_small`` counts the side first and broadcasts it when it has
at most ``max_rows`` rows; beyond that it falls back to a shuffle join, where adaptive
execution can still split skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows a side may hold and still be broadcast (a few bytes per key column each).
BROADCAST_MAX_ROWS = 2_000_000


def join_small(large: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, null_safe: bool = False) -> DataFrame:
    """Join ``large`` with ``small`` on ``on``, broadcasting ``small`` if it is small enough.

    With ``null_safe`` a null key matches a null key, as needed when null is a group.
    ``small`` is counted once (one Spark job), so pass a plan that is cheap to evaluate
    or already materialised.
    """
    on = list(on)
    fits = small.limit(max_rows + 1).count() <= max_rows
    right = F.broadcast(small) if fits else small
    if not null_safe:
        return large.join(right, on, how)
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in on else F.col(c) for c in small.columns])
    cond = [large[c].eqNullSafe(F.col(f"_k_{c}")) for c in on]
    return large.join(renamed, cond, how).drop(*[f"_k_{c}" for c in on])


def growing(side: DataFrame) -> DataFrame:
    """``side`` of a join, marked to be shuffled however small it looks.

    Spark judges a scan by its compressed file size and broadcasts what seems below 10 MB. Key
    columns of well compressed extracts can then be many millions of rows, which all pass
    through the driver. Use it for every side whose rows grow with the data.
    """
    return side.hint("merge")


# A key needs at least this many rows to count as heavy: below it, one task handles the
# key's rows easily and a plain shuffle join is cheaper than splitting the join.
MIN_HEAVY_ROWS = 100_000


def heavy_keys(large: DataFrame, on: str, heavy_fraction: float = 1e-4,
               min_rows: int = MIN_HEAVY_ROWS) -> list:
    """Keys holding at least ``heavy_fraction`` of ``large``'s rows and at least
    ``min_rows`` rows; there are at most ``1 / heavy_fraction`` of them."""
    total = large.count()
    threshold = max(min_rows, heavy_fraction * total)
    counts = large.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in counts.where(F.col("_rows") >= threshold).select(on).collect()]


def skew_aware_join(large: DataFrame, small: DataFrame, on: str, how: str = "inner",
                    heavy_fraction: float = 1e-4, heavy: list | None = None,
                    min_rows: int = MIN_HEAVY_ROWS) -> DataFrame:
    """Join on one key column where a few keys of ``large`` may hold much of its rows.

    Keys holding at least ``heavy_fraction`` of ``large``'s rows are heavy; there can be
    at most ``1 / heavy_fraction`` of them, so the rows of ``small`` for those keys are a
    bounded table and are broadcast, and heavy rows of ``large`` are joined where they
    lie, without a shuffle. All other keys use an ordinary shuffle join, in which no key
    is big. ``small`` should hold few rows per key (such as one label per key). ``how``
    is ``inner`` or ``left``. Pass ``heavy`` to reuse keys found earlier.
    """
    if heavy is None:
        heavy = heavy_keys(large, on, heavy_fraction, min_rows)
    if not heavy:
        return large.join(small, on, how)
    key_type = large.schema[on].dataType
    heavy_df = F.broadcast(large.sparkSession.createDataFrame(
        [(k,) for k in heavy], T.StructType([T.StructField(on, key_type, True)])))
    heavy_small = small.join(heavy_df, on, "left_semi")
    heavy_large = large.join(heavy_df, on, "left_semi")
    light_large = large.join(heavy_df, on, "left_anti")
    light_small = small.join(heavy_df, on, "left_anti")
    return light_large.join(light_small, on, how).unionByName(
        heavy_large.join(F.broadcast(heavy_small), on, how))
