"""Sharding a corpus into shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text and then one of their id, so copies of a text
stand side by side. Boundaries between shards are found without sorting: candidate boundaries
cut the range of keys, one pass counts the exact bytes below each, and the next pass looks
only between the two candidates around each target, until a boundary's bytes are within the
tolerance. Each pass is a grouped sum with a bounded number of groups. Where one text's copies
alone hold too many bytes, the boundary is refined within them by the second hash. Then every
document's shard is known from its own keys, and one exchange moves it there.

Within a shard, documents are numbered from 0 in an order random to their content. Numbering
goes piece by piece (a slice of the hash range), so no task needs a whole shard.

Odd rows: a null text has size 1 (its bytes, none, plus 1) and an empty one too; rows that
share text and id can't be parted; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import checkpointed, free_name

TOLERANCE = 0.005
BINS = 1024
KEY_END = 1 << 63
ROWS_PER_PIECE = 200_000
MIN_PIECES = 16


def _hash(value: Column) -> Column:
    """A hash from 0 up to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(value), 1)


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """``shards - 1`` boundaries (key, next_key): a row belongs behind each boundary that is
    not above its own pair of keys. ``rows`` holds key, next_key and size.

    Each boundary keeps the range its value must lie in and the bytes below that range.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    open_ranges = {at: (None, 0, KEY_END, 0) for at in range(1, shards)}  # key fixed so far, range, bytes below
    done: dict[int, tuple[int, int]] = {}
    while open_ranges:
        # Ranges of text keys first: they are equal or apart, so each row counts in one at most.
        current = {at: one for at, one in open_ranges.items() if one[0] is None} or dict(open_ranges)
        ranges = sorted({one[:3] for one in current.values()}, key=str)
        place = F.lit(None).cast("struct<range:int,bin:long>")
        for number, (key, low, high) in enumerate(ranges):
            column = "key" if key is None else "next_key"
            inside = F.col(column).between(low, high - 1)
            width = -(-(high - low) // BINS)
            cell = F.struct(F.lit(number).alias("range"), F.expr(f"({column} - {low}L) div {width}L").alias("bin"))
            place = F.when(inside if key is None else inside & (F.col("key") == key), cell).otherwise(place)
        cells = rows.select(place.alias("cell"), "size").where("cell is not null")
        counts: dict[int, dict[int, int]] = {}
        for row in cells.groupBy("cell").agg(F.sum("size").alias("size")).collect():
            counts.setdefault(row["cell"]["range"], {})[row["cell"]["bin"]] = row["size"]
        for at, (key, low, high, below) in current.items():
            number, width = ranges.index((key, low, high)), -(-(high - low) // BINS)
            target = total * at / shards
            bins = counts.get(number, {})
            for cell in sorted(bins):
                if below + bins[cell] >= target:
                    break
                below += bins[cell]
            else:
                cell = 0
            start, end, above = low + cell * width, min(high, low + (cell + 1) * width), below + bins.get(cell, 0)
            value, off = min((start, target - below), (end, above - target), key=lambda one: abs(one[1]))
            whole = (value, 0) if key is None else (key, value)
            if abs(off) <= slack or (width == 1 and key is not None):
                done[at] = whole
                del open_ranges[at]
            elif width == 1:
                open_ranges[at] = (start, 0, KEY_END, below)
            else:
                open_ranges[at] = (key, start, end, below)
    return [done[at] for at in sorted(done)]


def assign(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id", into: str = "shard",
           slot: str = "slot", tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with their shard (0 to ``shards - 1``) and slot (0, 1, ... in each shard)."""
    docs = docs.drop(into, slot)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    keys = checkpointed(docs.select(_hash(F.col(text)).alias("key"), _hash(F.col(doc_id)).alias("next_key"),
                                    size.alias("size")))
    bounds = splitters(keys, shards, tolerance)

    def shard_of(key: Column, next_key: Column) -> Column:
        behind = [F.when((key > a) | ((key == a) & (next_key >= b)), 1).otherwise(0) if a < KEY_END else F.lit(0)
                  for a, b in bounds]
        return reduce(lambda x, y: x + y, behind, F.lit(0)).cast("int")

    pieces = max(MIN_PIECES, -(-keys.count() // (shards * ROWS_PER_PIECE)))

    def piece_of(next_key: Column) -> Column:
        return F.pmod(next_key, F.lit(pieces)).cast("int")

    counts = keys.groupBy(shard_of(F.col("key"), F.col("next_key")).alias("of"), piece_of(F.col("next_key")).alias("piece")
                          ).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("of").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("of", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    a, b, piece, start = (free_name(docs, name) for name in ("key", "next_key", "piece", "start"))
    placed = (docs.withColumn(a, _hash(F.col(text))).withColumn(b, _hash(F.col(doc_id)))
              .withColumn(into, shard_of(F.col(a), F.col(b))).withColumn(piece, piece_of(F.col(b))))
    # One row for each piece of 200,000 documents or so: small at any size.
    starts = F.broadcast(starts.select(F.col("of").alias(into), F.col("piece").alias(piece), F.col("start").alias(start)))
    numbered = placed.withColumn(slot, F.row_number().over(Window.partitionBy(into, piece).orderBy(b, a)))
    return numbered.join(starts, [into, piece]).withColumn(slot, F.col(slot) - 1 + F.col(start)).select(
        *[F.col(f"`{c}`") for c in docs.columns], into, slot)
