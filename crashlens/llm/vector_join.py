"""Near-duplicate vectors by an epsilon grid order join.

Vectors whose cosine reaches a limit lie, at unit length, within a fixed distance of each
other, and so do their projections. The join sorts the distinct vectors by the grid cells of
their leading principal directions, cut at that distance, and cuts the sequence into
intervals. Starting with the whole sequence, pairs of intervals are split again and again;
pairs whose bounding boxes lie further apart than the distance are provably without links and
go no further. The pairs of short intervals that remain are compared in full, each in a task
of its own, and return one row for each linked vector: how many others it is linked with there
and one vector that it is connected to. So large groups of near copies never become lists of
pairs.

Copies of a vector are compared once and counted as often as they occur. The directions come
from ``FIT_ROWS`` distinct vectors; they only decide how much is skipped, never what is linked.

Odd rows: vectors that are null, empty, all zeros or hold a null, NaN or infinite component
link with nothing and stand for themselves. A shorter vector counts as padded with zeros. Rows
that share an id are rows of their own; a null id stands for a component only where no member
has one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import checkpointed
from crashlens.operators.graph import linked_components

MIN_COSINE = 0.9
DIRECTIONS = 8
FIT_ROWS = 4096
# Vectors in an interval: a power of two, so that a row's number tells its interval.
INTERVAL_BITS = 12
# An interval is split into this many (as bits) at each step.
SPLIT_BITS = 3
# Pairs that one copy of an interval serves; beyond that, the interval is read from more copies.
PAIRS_PER_COPY = 64
TILE = 512
ROW_BITS = 33  # of monotonically_increasing_id within a partition


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors at unit length in double precision, padded with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    # A power of two first, so that squares neither overflow nor vanish.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def principal_directions(classes: DataFrame, width: int, count: int = DIRECTIONS) -> np.ndarray:
    """The ``count`` directions in which a fixed sample of the vectors spreads most."""
    sample = classes.orderBy("h1", "h2").select("vector").limit(FIT_ROWS).toArrow().column("vector").combine_chunks()
    unit = unit_rows(sample, width)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, :count]


def in_grid_order(classes: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """``classes`` sorted by grid cell, with their ``spot`` (the projection) and ``number``."""
    width = directions.shape[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = unit_rows(batch.column("vector"), width) @ directions
            cells = np.floor(spots / reach).astype(int)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(spots), pa.list_(pa.float64())), pa.array(list(cells), pa.list_(pa.int64()))],
                [*batch.schema.names, "spot", "cell"])

    schema = T.StructType([*classes.schema.fields, T.StructField("spot", T.ArrayType(T.DoubleType())),
                           T.StructField("cell", T.ArrayType(T.LongType()))])
    order = ["cell", "spot", "h1", "h2"]  # down to single vectors, so that no cell is too large for a task
    placed = classes.mapInArrow(place, schema)
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cell").withColumn(
        "number", F.monotonically_increasing_id())


def _boxes(spots: DataFrame, key: Column, low: str, high: str, count: int) -> DataFrame:
    return spots.groupBy(key.alias("at")).agg(
        F.array(*[F.min(F.col(low)[i]) for i in range(count)]).alias("low"),
        F.array(*[F.max(F.col(high)[i]) for i in range(count)]).alias("high"))


def close_intervals(intervals: DataFrame, reach: float, bits: int, count: int) -> DataFrame:
    """(a, b) of all intervals, a <= b, whose boxes are within ``reach`` of each other.

    ``intervals`` holds (at, low, high), ``at`` having ``bits`` bits. All pairs descend from the
    pair of the whole sequence with itself.
    """
    steps = -(-bits // SPLIT_BITS)
    pairs = intervals.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for step in reversed(range(steps)):
        boxes = _boxes(intervals, F.shiftright("at", step * SPLIT_BITS), "low", "high", count)

        def parts(whole: str) -> Column:
            first = F.shiftleft(whole, SPLIT_BITS)
            return F.explode(F.sequence(first, first + F.lit((1 << SPLIT_BITS) - 1)))

        left = boxes.select(F.col("at").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
        right = boxes.select(F.col("at").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
        apart = sum((F.pow(F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i],
                                      F.col("low_b")[i] - F.col("high_a")[i]), F.lit(2)) for i in range(count)), F.lit(0.0))
        pairs = (pairs.select(parts("a").alias("a"), "b").join(left, "a")
                 .select("a", "low_a", "high_a", parts("b").alias("b")).where("a <= b").join(right, "b")
                 .where(apart <= reach * reach).select("a", "b"))
    return pairs


def connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each element's smallest connected one) after linking ``a`` with ``b``."""
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def close_tiles(spots: np.ndarray, reach: float, a: tuple[int, int], b: tuple[int, int]) -> Iterator[tuple[slice, slice]]:
    """Short pieces of the sequences ``a`` and ``b`` that may hold links, found by halving them."""
    if a != b:
        x, y = spots[slice(*a)], spots[slice(*b)]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gap @ gap > reach * reach:
            return
    if max(a[1] - a[0], b[1] - b[0]) <= TILE:
        yield slice(*a), slice(*b)
        return
    halves = [[(start, (start + end) // 2), ((start + end) // 2, end)] if end - start > TILE else [(start, end)]
              for start, end in (a, b)]
    for x in halves[0]:
        for y in halves[1]:
            if a != b or x <= y:
                yield from close_tiles(spots, reach, x, y)


def _compare(directions: np.ndarray, min_cosine: float, reach: float):
    width = directions.shape[0]
    # Single precision finds the rows worth comparing; this is more than its products can be off.
    margin = (width + 4) * 1.2e-7

    def compare(pair: pa.Table) -> pa.Table:
        intervals = pair.sort_by("at").column("members").combine_chunks()
        rows = intervals.flatten()
        numbers, copies = rows.field("number").to_numpy(), rows.field("copies").to_numpy()
        unit = unit_rows(rows.field("vector"), width)
        single = unit.astype(np.float32)
        split = intervals.value_lengths()[0].as_py()
        a, b = (0, split), (split, len(rows)) if len(intervals) > 1 else (0, split)
        count, root = np.zeros(len(rows)), np.arange(len(rows))
        for x, y in close_tiles(unit @ directions, reach, a, b):
            near = single[x] @ single[y].T >= min_cosine - margin
            i, j = near.any(axis=1).nonzero()[0] + x.start, near.any(axis=0).nonzero()[0] + y.start
            linked = (unit[i] @ unit[j].T >= min_cosine) & (i[:, None] != j)
            count[i] += linked @ copies[j].astype(float)
            if x != y:
                count[j] += copies[i].astype(float) @ linked
            one, other = linked.nonzero()
            root = connect(root, i[one], j[other])
        found = count.nonzero()[0]
        return pa.table({"number": numbers[found], "n_links": count[found].astype(np.int64), "meets": numbers[root[found]]})
    return compare


def links(vectors: DataFrame, min_cosine: float = MIN_COSINE, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, n_links, component_id) of every row: how many other rows have a cosine of at
    least ``min_cosine`` (above 0) with it, and the smallest id that such links reach from it."""
    reach = (2 - 2 * min_cosine) ** 0.5 + 1e-9
    value = F.when(_usable(F.col(vector)), F.col(vector))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), value.alias("vector")).select(
        "vec_id", "vector", *[F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(n), "vector")).alias(f"h{n}") for n in (1, 2)])
    classes = checkpointed(rows.where("vector IS NOT NULL").groupBy("h1", "h2").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector")))
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    directions = principal_directions(classes, width)
    count = directions.shape[1]
    ordered = checkpointed(in_grid_order(classes, directions, reach))

    # An interval's place in the sequence: its partition's number, then its own within that.
    own_bits = ROW_BITS - INTERVAL_BITS
    last = ordered.agg(F.max(F.shiftright("number", ROW_BITS)).alias("partition"), F.max(
        F.shiftright("number", INTERVAL_BITS).bitwiseAND(F.lit((1 << own_bits) - 1))).alias("own")).first()
    bits = (last["own"] or 0).bit_length()
    place = F.shiftleft(F.shiftright("number", ROW_BITS), bits) + F.shiftright("number", INTERVAL_BITS).bitwiseAND(
        F.lit((1 << own_bits) - 1))
    boxes = checkpointed(_boxes(ordered, place, "spot", "spot", count))
    pairs = checkpointed(close_intervals(boxes, reach, bits + (last["partition"] or 0).bit_length(), count))

    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("at"))
    shares = sides.groupBy("at").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_COPY).alias("shares"))
    members = ordered.groupBy(place.alias("at")).agg(F.collect_list(F.struct("number", "copies", "vector")).alias("members"))
    shared = members.join(shares, "at").select(
        "at", "members", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    wanted = sides.join(shares, "at").select("a", "b", "at", F.pmod(F.xxhash64("a", "b"), "shares").alias("share"))
    found = checkpointed(wanted.join(shared, ["at", "share"]).select("a", "b", "at", "members").groupBy("a", "b").applyInArrow(
        _compare(directions, min_cosine, reach), "number long, n_links long, meets long"))

    counts = found.groupBy("number").agg(F.sum("n_links").alias("n_links"))
    groups = linked_components(found.select("number", "meets"), node="number", value="meets")
    named = ordered.select("number", "h1", "h2", "copies", "first_id").join(counts, "number", "left").join(
        groups, "number", "left").withColumn("group", F.coalesce("GROUP_ID", "number"))
    firsts = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    result = named.join(firsts, "group").select(
        "h1", "h2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.drop("vector").join(result, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
