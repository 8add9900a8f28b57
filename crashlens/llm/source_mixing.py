"""Mixing sources to target weights by Poisson replication.

A source that should make up a share ``w`` of the mix but makes up ``s`` of the corpus is
repeated ``scale * w / s`` times on average. Each document draws its own number of copies
from a Poisson distribution with that mean: a hash of its id and the seed gives a uniform
number, and inverting the distribution function gives the count. So every document is
decided by itself, a rerun gives the same mix, and sources need no sorting or sampling. The
copies are then dealt to partitions and ordered there by another hash, which shuffles the
whole mix with one exchange.

Shares are measured in characters of text. Odd rows: a null source is a source of its own;
null and empty texts count as one character; rows that share an id get the same number of
copies; a source without a weight (or weight 0) is left out; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import free_name
from crashlens.operators.joins import join_small

SEED = 17
# Weight of a source by default: its size to this power, which evens sources out.
TEMPERATURE = 0.7


def uniform(*parts: Column) -> Column:
    """A number from 0 up to (not including) 1 that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                     text: str = "text", scale: float = 1.0, temperature: float = TEMPERATURE) -> DataFrame:
    """(source, size, rate): how often each source is repeated on average.

    Without ``weights`` a source weighs its size to the power ``temperature``. The mix has
    ``scale`` times the size of the corpus.
    """
    size = F.greatest(F.length(text), F.lit(1))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(size, F.lit(1))).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
        weighed = sizes.withColumn("weight", weight).where("weight > 0")
    totals = weighed.agg(F.sum("weight").alias("all_weights"))
    corpus = sizes.agg(F.sum("size").alias("all_sizes"))
    return (weighed.join(F.broadcast(totals)).join(F.broadcast(corpus))  # one row each
            .select("source", "size", (F.lit(float(scale)) * F.col("weight") / F.col("all_weights")
                                       * F.col("all_sizes") / F.col("size")).alias("rate")))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """(source, steps): the Poisson distribution function of each rate at 0, 1, 2, ... up to
    where it is 1 within double precision."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    points = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    up_to = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(up_to)
    chance = F.exp(F.col("k") * F.log("rate") - F.col("rate") - F.col("log_factorial"))
    reached = points.withColumn("log_factorial", log_factorial).withColumn("reached", F.sum(chance).over(up_to))
    steps = F.sort_array(F.collect_list("reached"))
    return reached.groupBy("source").agg(steps.alias("steps"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source", text: str = "text",
        doc_id: str = "doc_id", into: str = "copy", scale: float = 1.0, temperature: float = TEMPERATURE,
        seed: int = SEED) -> DataFrame:
    """The mix: ``docs`` with each row repeated by its count, in random order.

    The column ``into`` (replaced if present) numbers the copies of a document from 0.
    """
    steps_name, count_name = free_name(docs, "steps"), free_name(docs, "copies")
    steps = poisson_steps(repetition_rates(docs, weights, source, text, scale, temperature)).select(
        F.col("source").alias(source), F.col("steps").alias(steps_name))
    drawn = uniform(F.lit(seed), F.col(doc_id))
    # The draw's count is the number of steps at or below it.
    count = F.size(F.filter(F.col(steps_name), lambda reached: reached <= drawn))
    repeated = (join_small(docs.drop(into), steps, [source], null_safe=True)
                .withColumn(count_name, count).where(F.col(count_name) > 0)
                .withColumn(into, F.explode(F.sequence(F.lit(0), F.col(count_name) - 1))))
    order = free_name(docs, "position")
    columns = [*[F.col(f"`{c}`") for c in docs.columns if c != into], F.col(into)]
    placed = repeated.select(*columns, F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.col(into)).alias(order))
    return placed.repartition(order).sortWithinPartitions(order).drop(order)
