"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment signatures.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word
shingles. Two fingerprints are linked if at most three bits differ. Cut into two halves, at
least one half then differs by at most one bit. So each half is indexed as it is and with
each of its bits left out in turn; linked fingerprints share such a signature, an equality
join finds them, and their distance is verified.

Copies cost nothing, since only distinct fingerprints are indexed. Where very many
fingerprints share a signature, pairs would grow with the square of their number. There,
they meet at *midpoints* of the other half instead: two halves at most three bits apart
have a value within one bit of one and two bits of the other. Linking all that meet at a
midpoint to one of those within one bit keeps every connection, with a fixed number of rows
for each fingerprint.

Odd rows: texts with fewer words than a shingle are one shingle; texts without words (null
included) have fingerprint zero and are linked like any other; rows may share an id; a null
id stands for a component only where no member has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import checkpointed, free_name
from crashlens.llm.components import smallest_linked

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HALF_BITS = 32
# From here on midpoints give fewer rows than pairs do.
CROWDED = 1000


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of UTF-8 text as a signed 64-bit integer."""
    import xxhash

    words = text.lower().split()  # both touch ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = SHINGLE_WORDS,
                 check: str | None = None) -> DataFrame:
    """(doc_id, fingerprint) of every row, and the column ``check`` (a long) if it is named."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py() or b"", width) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), *batch.columns[2:]], names)

    names = ["doc_id", "fingerprint"] + ["check"] * bool(check)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"),
                       *[F.col(name).alias("check") for name in [check] if name])
    return rows.mapInArrow(hashed, ", ".join(f"{name} long" for name in names))


def _half(value: Column, half: int) -> Column:
    return F.shiftrightunsigned(value, HALF_BITS * half).bitwiseAND(F.lit(0xFFFFFFFF))


def signatures(prints: DataFrame) -> DataFrame:
    """(signature, left_out, half, fingerprint): each half as it is (``left_out`` 32) and with
    one bit left out. A signature holds the half's number, the bit and the half's value."""
    def variants(half: int) -> Column:
        value = _half(F.col("fingerprint"), half)
        masks = [(half << 38 | bit << 32, 0xFFFFFFFF & ~(1 << bit)) for bit in range(HALF_BITS + 1)]
        return F.array(*[value.bitwiseAND(F.lit(mask)) + F.lit(tag) for tag, mask in masks])

    return prints.select(F.explode(F.concat(variants(0), variants(1))).alias("signature"), "fingerprint")


def _bit_left_out(signature: Column) -> Column:
    return F.shiftright(signature, 32).bitwiseAND(F.lit(63)).cast("int")


def _pairs(rows: DataFrame, max_distance: int) -> DataFrame:
    """Linked pairs among the fingerprints that share a signature. With a bit left out, one
    of a pair has that bit and the other lacks it, so each pair is met once."""
    a = rows.select("signature", F.col("fingerprint").alias("a"))
    b = rows.select("signature", F.col("fingerprint").alias("b"))
    bit = _bit_left_out(F.col("signature"))
    place = bit + F.shiftright("signature", 38).cast("int") * HALF_BITS
    differs = F.call_function("shiftrightunsigned", F.col("a").bitwiseXOR(F.col("b")), place).bitwiseAND(F.lit(1)) == 1
    return (a.join(b, "signature").where((F.col("a") < F.col("b")) & ((bit == HALF_BITS) | differs)
                                         & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b"))


def _midpoint_links(rows: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect the same fingerprints as ``_pairs`` does, by way of midpoints."""
    near = [0, *[1 << i for i in range(HALF_BITS)]]
    far = [1 << i | 1 << j for i, j in combinations(range(HALF_BITS), 2)]
    whole = _bit_left_out(F.col("signature")) == HALF_BITS
    other = F.when(F.shiftright("signature", 38) == 0, _half(F.col("fingerprint"), 1)).otherwise(
        _half(F.col("fingerprint"), 0))
    # With a bit left out, the other halves differ by two bits at most: both are near.
    flips = F.when(whole, F.array(*map(F.lit, near + far)).cast("array<long>")).otherwise(
        F.array(*map(F.lit, near)).cast("array<long>"))
    met = rows.select("signature", "fingerprint", other.alias("other"), F.explode(flips).alias("flip")).select(
        "signature", "fingerprint", F.col("other").bitwiseXOR(F.col("flip")).alias("midpoint"),
        (F.bit_count("flip") <= 1).alias("near"))
    centres = met.groupBy("signature", "midpoint").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.count(F.lit(1)).alias("n")).where(
        F.col("a").isNotNull() & (F.col("n") > 1)).drop("n")
    return (met.join(centres, ["signature", "midpoint"]).select("a", F.col("fingerprint").alias("b"))
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .distinct())


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """(a, b) fingerprints at most ``max_distance`` bits apart that connect all linked ones.

    ``prints`` holds distinct fingerprints; ``max_distance`` may be 1 to 3.
    """
    if not 1 <= max_distance <= 3:
        raise ValueError("two halves find distances of 1 to 3 bits")
    rows = signatures(prints)
    sizes = rows.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = checkpointed(rows.join(sizes, "signature"))
    return _pairs(shared.where(F.col("n") <= crowded), max_distance).union(
        _midpoint_links(shared.where(F.col("n") > crowded), max_distance))


def groups(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """(fingerprint, group) of distinct fingerprints: ``group`` is the smallest fingerprint that
    links reach."""
    found = smallest_linked(links(prints, max_distance, crowded)).withColumnRenamed("node", "fingerprint")
    return prints.join(found, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "fingerprint").alias("group"))


def components(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = SHINGLE_WORDS,
               max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: ``component_id`` is the smallest id
    that links reach from the row."""
    prints = checkpointed(fingerprints(docs, text, doc_id, width))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    joined = classes.join(groups(classes.select("fingerprint"), max_distance, crowded), "fingerprint")
    firsts = joined.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = joined.join(firsts, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id (null comes last),
    and of different texts with that id the one with the smallest hash."""
    check, first_id, first_check = free_name(docs, "check"), free_name(docs, "first_id"), free_name(docs, "first_check")
    marked = docs.withColumn(check, F.xxhash64(text))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "check")
    classes = checkpointed(fingerprints(marked, text, doc_id, width, check).groupBy("fingerprint").agg(F.min(rank).alias("first")))
    stays = classes.join(groups(classes.select("fingerprint"), max_distance), "fingerprint").groupBy("group").agg(
        F.min("first").alias("first")).select(F.col("first.doc_id").alias(first_id), F.col("first.check").alias(first_check))
    return marked.join(stays, marked[doc_id].eqNullSafe(F.col(first_id)) & (marked[check] == F.col(first_check)),
                       "left_semi").dropDuplicates([doc_id, check]).drop(check)
