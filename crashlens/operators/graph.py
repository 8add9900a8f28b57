"""Connected components of crashes linked by shared values (such as a VIN).

Crashes and the values linking them form a bipartite graph held as a table of distinct
(value, crash) pairs. Values found in one crash link nothing and are left out; the others are
named by their smallest crash, so that rounds handle ids only. Labels start as each crash's own id and repeatedly take the
minimum over the crash's values (each value first takes the minimum over its crashes),
with pointer jumping (a crash adopts its label's label) so long chains collapse in few
rounds. Each round is two grouped minimums and a few joins; no crash pairs are ever
emitted, so a value shared by millions of crashes costs one aggregate, not a quadratic
blow-up. Joins keyed by a value or a label use :func:`skew_aware_join`, because one
fleet VIN or one giant component can hold a large share of all rows. Every round's
labels are checkpointed to the shared checkpoint folder, which bounds the lineage and
lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import MIN_HEAVY_ROWS, growing, heavy_keys, skew_aware_join

MAX_ROUNDS = 64


def _materialise(df: DataFrame) -> DataFrame:
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.cache()


def linked_components(pairs: DataFrame, node: str = "CRASH_ID", value: str = "VALUE",
                      heavy_fraction: float = 1e-4, min_heavy_rows: int = MIN_HEAVY_ROWS,
                      max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Component label (smallest node id of the component) for every node in ``pairs``.

    ``pairs`` holds (value, node) rows; nodes sharing a value are linked, and links
    chain. Returns (node, ``GROUP_ID``) for every node that occurs in ``pairs``.
    Labels only ever decrease, so a round changed nothing exactly when the sum of the
    labels stayed the same; that sum and the labels now shared by many nodes come from
    one aggregate per round. Labels still changing after ``max_rounds`` raise an error.
    """
    given = _materialise(pairs.select(F.col(value).alias("_v"), F.col(node).alias("_n")).distinct())
    # Values with the same smallest node are connected through it, so they may share its name.
    shared = given.groupBy("_v").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last")).where("_first < _last")
    linked = skew_aware_join(given, growing(shared), "_v", heavy=heavy_keys(given, "_v", heavy_fraction, min_heavy_rows))
    edges = _materialise(linked.select(F.col("_first").alias("_v"), "_n").distinct())
    hot_values = heavy_keys(edges, "_v", heavy_fraction, min_heavy_rows)
    labels = _materialise(edges.select("_n").distinct().withColumn("_l", F.col("_n")))
    hot_threshold = max(min_heavy_rows, heavy_fraction * labels.count())
    hot_labels: list = []
    previous = None
    for _ in range(max_rounds):
        # Spread: each node takes the smallest label among the nodes sharing a value.
        value_label = edges.join(labels, "_n").groupBy("_v").agg(F.min("_l").alias("_vl"))
        spread = (skew_aware_join(edges, value_label, "_v", heavy=hot_values)
                  .groupBy("_n").agg(F.min("_vl").alias("_m")))
        # Hook: each label (a root) takes the smallest spread label of the nodes it labels.
        hooks = (labels.join(spread, "_n").groupBy(F.col("_l").alias("_n"))
                 .agg(F.min("_m").alias("_h")))
        hooked = spread.join(hooks, "_n", "left").select(
            "_n", F.least("_m", F.coalesce("_h", "_m")).alias("_l"))
        # Shortcut: jump twice towards the root.
        labels = _materialise(_jump(_jump(hooked, hot_labels), hot_labels))
        sizes = labels.groupBy("_l").agg(F.count(F.lit(1)).alias("_c"))
        total, hot_labels = _round_stats(sizes, hot_threshold)
        if total is None or total == previous:  # None: there are no nodes
            break
        previous = total
    else:
        raise RuntimeError(f"components still changed after {max_rounds} rounds")
    alone = given.select("_n").distinct().join(growing(labels), "_n", "left_anti").withColumn("_l", F.col("_n"))
    return labels.unionByName(alone).select(F.col("_n").alias(node), F.col("_l").alias("GROUP_ID"))


def _jump(labels: DataFrame, hot_labels: list) -> DataFrame:
    """Pointer jumping: every node takes the smaller of its label and its label's label."""
    parents = labels.select(F.col("_n").alias("_p"), F.col("_l").alias("_pl"))
    jumped = skew_aware_join(labels.withColumnRenamed("_l", "_p"), parents, "_p", "left", heavy=hot_labels)
    return jumped.select("_n", F.least("_p", F.coalesce("_pl", "_p")).alias("_l"))


def _round_stats(sizes: DataFrame, hot_threshold: float):
    """(sum of all labels, labels held by at least ``hot_threshold`` nodes)."""
    row = sizes.agg(
        F.sum(F.col("_l").cast("decimal(38,0)") * F.col("_c")).alias("_total"),
        F.collect_list(F.when(F.col("_c") >= hot_threshold, F.col("_l"))).alias("_hot")).first()
    return row["_total"], list(row["_hot"])


def component_sizes(labels: DataFrame, node: str = "CRASH_ID", min_heavy_rows: int = MIN_HEAVY_ROWS) -> DataFrame:
    """Add ``GROUP_SIZE``, the number of nodes sharing the row's ``GROUP_ID``."""
    sizes = labels.groupBy("GROUP_ID").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return skew_aware_join(labels, sizes, "GROUP_ID", min_rows=min_heavy_rows).select(node, "GROUP_ID", "GROUP_SIZE")
