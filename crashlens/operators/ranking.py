"""Ranking and top-k operators.

Every operator here aggregates first and ranks the aggregated groups, never raw rows.
Top-k keeps ``orderBy`` next to ``limit`` so Spark plans a distributed partial top-k
(``TakeOrderedAndProject``) instead of a full sort. Global dense ranks are computed over
the distinct values of the measure only: groups whose counts sum to N can hold at most
sqrt(2N) distinct counts, so the single-partition window sees a small, bounded input,
and the ranks join back through a broadcast of that bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_order(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str] | str, k: int) -> DataFrame:
    """First ``k`` rows by ``measure`` descending, then ``keys`` ascending (nulls first)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(F.col(measure).desc(), *_key_order(keys)).limit(k)


def most_frequent_values(df: DataFrame, col: str, n: int, count_col: str = "UNIT_ROWS") -> DataFrame:
    """The ``n`` commonest values of ``col`` by row count; null competes as a group."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return top_k(counts, count_col, [col], n)


def dense_rank_desc(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Add the dense rank of ``measure`` descending over the whole of ``df``.

    1 goes to the largest value, equal values share a rank and ranks have no gaps.
    """
    levels = df.select(measure).distinct()
    ranked = levels.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(F.col(measure).desc())).cast("long"))
    return df.join(F.broadcast(ranked), measure, "inner")


def top_dense_band(df: DataFrame, measure: str, lo: int, hi: int) -> DataFrame:
    """Rows of ``df`` whose dense rank by ``measure`` descending lies in ``[lo, hi]``.

    Only the ``hi`` largest distinct values of the measure are needed, so they are found
    with a partial top-k and broadcast as a list of at most ``hi`` rows.
    """
    levels = df.select(measure).distinct().orderBy(F.col(measure).desc()).limit(hi)
    band = levels.withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.col(measure).desc()))
    ).where(F.col("_rank").between(lo, hi)).select(measure)
    return df.join(F.broadcast(band), measure, "left_semi")


def top_per_group(df: DataFrame, group: Sequence[str] | str, measure: str) -> DataFrame:
    """Rows holding the largest ``measure`` of their group, ties all kept.

    The group maximum is a hash aggregate with map-side combining, joined back on the
    group key, so no group is ever sorted or gathered in one task.
    """
    group = [group] if isinstance(group, str) else list(group)
    renamed = {g: f"_grp{i}" for i, g in enumerate(group)}
    best = df.groupBy(*group).agg(F.max(measure).alias("_best"))
    best = best.select(*[F.col(g).alias(r) for g, r in renamed.items()], "_best")
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    joined = df.join(best, cond + [F.col(measure) == F.col("_best")], "left_semi")
    return joined


def rank_within(df: DataFrame, group: Sequence[str] | str, measure: str, rank_col: str,
                dense: bool = True) -> DataFrame:
    """Rank rows by ``measure`` descending inside each group (dense or with gaps)."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_col, fn.over(w))
