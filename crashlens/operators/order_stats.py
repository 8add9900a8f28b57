"""Exact order statistics per group without gathering a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one hash map, so a
group holding a third of the rows would have to fit one task's memory. Here the median
is found by narrowing a value range instead: each pass counts rows per (group, bin) over
4096 bins of the current range (a partial aggregate, so a hot group costs no more than
any other), then keeps only the bin holding the wanted rank. Integer values converge in
a handful of passes (4096^4 covers microseconds over two thousand years). Every pass is
an ordinary distributed scan; only a few rows per group travel between passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import join_small

BINS = 4096
MAX_PASSES = 8


def exact_median(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Median of the integer column ``value`` per group, as a double.

    Nulls are ignored. For an even count the median is the mean of the two middle values.
    Groups with no non-null value get no row. Group columns may be null (a group of its
    own).
    """
    group = list(group)
    data = df.select(*group, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    stats = data.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranks = F.array(((F.col("_n") + 1) / 2).cast("long"), ((F.col("_n") + 2) / 2).cast("long"))
    targets = stats.select(
        *group, F.posexplode(ranks).alias("_which", "_rank"),
        F.col("_lo"), (F.col("_hi") + 1).alias("_hi"), F.lit(0).cast("long").alias("_below"))
    spark = df.sparkSession
    keys = [*group, "_which"]
    for _ in range(MAX_PASSES):
        targets = targets.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else targets.cache()
        widest = targets.agg(F.max(F.col("_hi") - F.col("_lo"))).first()[0]
        if widest is None or widest <= 1:
            break
        width = F.greatest(F.lit(1).cast("long"), F.ceil((F.col("_hi") - F.col("_lo")) / BINS).cast("long"))
        bounds = targets.select(*keys, "_lo", "_hi", "_below", "_rank", width.alias("_w"))
        rows = join_small(data, bounds, group, null_safe=True).where(
            (F.col("_v") >= F.col("_lo")) & (F.col("_v") < F.col("_hi")))
        hist = (rows.withColumn("_bin", F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("long"))
                .groupBy(*keys, "_bin", "_lo", "_hi", "_w", "_below", "_rank")
                .agg(F.count(F.lit(1)).alias("_c")))
        w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
        hit = hist.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank")))
        targets = hit.select(
            *keys, "_rank",
            (F.col("_lo") + F.col("_bin") * F.col("_w")).alias("_lo"),
            F.least(F.col("_hi"), F.col("_lo") + (F.col("_bin") + 1) * F.col("_w")).alias("_hi"),
            (F.col("_cum") - F.col("_c")).alias("_below"))
    else:
        raise RuntimeError(f"medians not narrowed to one value after {MAX_PASSES} passes")
    return targets.groupBy(*group).agg(F.avg(F.col("_lo").cast("double")).alias("median"))
