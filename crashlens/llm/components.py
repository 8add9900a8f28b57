"""Connected components of linked pairs, in two shuffles a round.

Links become stars step by step. First every node hands its larger neighbours over to its
smallest one, then every node joins its smaller neighbours to the smallest of them. Both keep
what is connected together, and labels only fall, so that in the end every node is linked to the
smallest of its component and to nothing else. The number of links never grows.

Each step deals links by node once; duplicates go and the smallest neighbour is found where they
lie. A node that holds a large share of all links is heavy, and there are few of those. Their links are dealt
in pieces: the first step looks their smallest neighbours up, the second treats a piece like a
node of its own, which keeps connections too and leaves at most ``PIECES`` links to the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import checkpointed

HEAVY_SHARE = 0.01
MIN_HEAVY = 100_000
PIECES = 64


def _heavy(links: DataFrame, at_least: float) -> dict[int, int]:
    """The smallest other of every node with ``at_least`` links."""
    sizes = links.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("other").alias("lowest"))
    return {row["node"]: row["lowest"] for row in sizes.where(F.col("n") >= at_least).collect()}


def _dealt(links: DataFrame, heavy: dict[int, int]) -> DataFrame:
    """Distinct (node, other) with ``moved``, the ``lowest`` other dealt with it and whether the node is ``heavy``."""
    is_heavy = F.col("node").isin(list(heavy)) if heavy else F.lit(False)
    keys = ["node", "piece"] if heavy else ["node"]
    piece = F.when(is_heavy, F.pmod(F.xxhash64("other"), F.lit(PIECES))).otherwise(F.lit(0).cast("long"))
    return (links.withColumn("piece", piece).repartition(*keys).groupBy(*keys, "other").agg(F.max("moved").alias("moved"))
            .withColumn("lowest", F.min("other").over(Window.partitionBy(*keys))).withColumn("heavy", is_heavy))


def smallest_linked(links: DataFrame, a: str = "a", b: str = "b", min_heavy: int = MIN_HEAVY) -> DataFrame:
    """(node, smallest) of every node that links, given by the columns ``a`` and ``b``, connect
    with a smaller one. Nodes that are the smallest of their component are not listed. Nodes with fewer
    than ``min_heavy`` links (more than ``PIECES``) are never heavy."""
    stars = checkpointed(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other"), F.lit(True).alias("moved")))
    ends = 2 * stars.count()
    while not stars.where("moved").isEmpty():
        both = stars.select(F.inline(F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))),
                            F.lit(False).alias("moved"))
        heavy = _heavy(both, max(min_heavy, HEAVY_SHARE * ends)) if ends >= min_heavy else {}
        lowest = F.col("lowest")
        if heavy:
            lowest = F.coalesce(F.create_map(*[F.lit(x) for pair in heavy.items() for x in pair])[F.col("node")], lowest)
        handed_over = _dealt(both, heavy).where("other > node").select(
            F.col("other").alias("node"), F.least("node", lowest).alias("other"), (lowest < F.col("node")).alias("moved"))
        stars = checkpointed(_dealt(handed_over, heavy).select(
            F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(F.col("other")).alias("node"),
            F.col("lowest").alias("other"),
            (F.col("moved") | F.col("heavy") | (F.col("other") != F.col("lowest"))).alias("moved")))
    return stars.select("node", F.col("other").alias("smallest"))
