"""Document fingerprints from closed syncmers over words.

Of every ``LENGTH`` consecutive words, a run is an *anchor* if its smallest-hashed inner run of
``INNER`` words lies at its start or end. Whether a run is chosen depends on its own words
alone, so a passage keeps its anchors wherever it stands. The words are preceded by blanks, and
runs over blanks are always anchors, which gives short texts some too.

A fingerprint lists the anchors of the whole text in order, each hashed together with its
distance from the one before. Two texts match at an anchor if both have it at that distance:
passages in common match position by position, at any offset. The likeness of two fingerprints
is the share of their distinct entries that both have (1 if both are empty).

Odd rows: null and blank texts have an empty fingerprint. All is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import checkpointed, let, words

LENGTH = 8
INNER = 2
FIRST_ID = -(1 << 63)


def anchors(text: Column, length: int = LENGTH, inner: int = INNER) -> Column:
    """The fingerprint of ``text`` as an array of distinct integers in order of position."""
    blanks = F.array_repeat(F.lit(0).cast("long"), length - 1)

    def chosen(hashes: Column, inners: Column) -> Column:
        def is_anchor(at: Column) -> Column:
            first, last = F.get(inners, at), F.get(inners, at + (length - inner))
            smallest = F.least(*[F.get(inners, at + step) for step in range(length - inner + 1)])
            return (at < length - 1) | (smallest == first) | (smallest == last)

        places = F.filter(F.sequence(F.lit(0), F.size(hashes) - length), is_anchor)
        return let(places, lambda p: F.array_distinct(F.transform(p, lambda at, number: F.hash(
            at - F.coalesce(F.get(p, number - 1), F.lit(0)), *[F.get(hashes, at + step) for step in range(length)]))))

    def of_words(all_words: Column) -> Column:
        hashes = F.concat(blanks, F.transform(all_words, lambda word: F.xxhash64(word)))
        return let(hashes, lambda h: let(
            F.transform(F.sequence(F.lit(0), F.size(h) - inner), lambda at: F.xxhash64(
                *[F.get(h, at + step) for step in range(inner)])), lambda inners: chosen(h, inners)))

    return let(words(text), lambda w: F.when(F.size(w) == 0, F.array().cast("array<int>")).otherwise(of_words(w)))


def as_text(found: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits for each entry."""
    return F.array_join(F.transform(found, lambda entry: F.lower(F.lpad(F.hex(
        entry.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share (0 to 1) of the entries of two fingerprints that both have."""
    return let(F.size(F.array_intersect(a, b)), lambda both: F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(
        both / (F.size(a) + F.size(b) - both)))


def following(ids: DataFrame, keys: list[str]) -> DataFrame:
    """``ids`` (distinct keys) with ``next``, the keys of the next row in ascending order; the
    last row's next is the first row. Rows are sorted in ranges, and only the first row of
    each range is looked at across ranges."""
    placed = checkpointed(ids.select(*keys).repartitionByRange(*keys).withColumn("part", F.spark_partition_id()))
    key = F.struct(*keys)
    # One row for each range, so one task can order them.
    firsts = placed.groupBy("part").agg(F.min(key).alias("first"))
    ranges = firsts.select("part", F.lead("first").over(Window.orderBy("part")).alias("then"))
    start = placed.agg(F.min(key).alias("start"))
    within = placed.withColumn("next", F.lead(key).over(Window.partitionBy("part").orderBy(*keys)))
    return within.join(F.broadcast(ranges), "part").join(F.broadcast(start)).select(
        *keys, F.coalesce("next", "then", "start").alias("next"))


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """How fingerprints stand up to an edit: each document's last quarter is replaced by the
    start of the next document (ascending id; after the last comes the first).

    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited and
    near_next. Rows that share id and text are one document in the order. Texts cross the
    network once; only starts and fingerprints of next documents are sent in addition.
    """
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST_ID)).alias("id"),
                        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("tie"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    printed = plain.withColumn("print", anchors(F.col("text")))
    sizes = checkpointed(plain.groupBy("id", "tie").agg(
        F.max(F.length("text")).alias("n_chars"), F.count(F.lit(1)).alias("n")))
    order = following(sizes, ["id", "tie"]).join(sizes, ["id", "tie"]).select(
        F.col("next.id").alias("id"), F.col("next.tie").alias("tie"), F.col("id").alias("for_id"),
        F.col("tie").alias("for_tie"), F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"))
    starts = order.join(printed, ["id", "tie"]).select(
        F.col("for_id").alias("id"), F.col("for_tie").alias("tie"), "quarter",
        F.substring(F.col("text"), F.lit(1), F.col("quarter")).alias("start"), F.col("print").alias("next_print"))
    if sizes.where("n > 1").limit(1).count():
        starts = starts.dropDuplicates(["id", "tie"])
    length = F.length("text")
    edited = printed.join(starts, ["id", "tie"]).withColumn("edited_text", F.concat(
        F.substring(F.col("text"), F.lit(1), length - F.col("quarter")), "start"))
    edited = edited.withColumn("edited_print", anchors(F.col("edited_text")))
    return edited.select(
        F.when(F.col("id") != FIRST_ID, F.col("id")).alias("doc_id"), length.cast("long").alias("n_chars"), "edited_text",
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
