"""Removing long word sequences that repeat across documents, by a compacted de Bruijn graph.

Every ``WINDOW`` consecutive words of a document are an edge of the graph. A document's edges are
first strung together where they lie, up to where their *anchor* changes (the smallest-hashed run
of ``ANCHOR`` words in a window). Anchors depend on a window's words alone, so documents that
share a passage cut it at the same places: one row for each piece instead of one for each edge.
Pieces whose anchor no other document has are left out first.

Pieces found in several documents are then compacted. A piece continues the one before it if that
one precedes it wherever it occurs, and occurs nowhere else; a join of the pieces with their
predecessors tells. What continues without a branch is one path, read off in order from the
document where it occurs first.

Hashes only propose repeats. Each occurrence of a path is looked up at its coordinates, and counts as
a repeat if an earlier document has the same words there, by their SHA-256 digest. Where documents part
ways, at a passage's ends or a changed word, different pieces have an anchor in common; the
windows of those are looked up one by one.

A word is removed if a window over it also starts in a document with a smaller id. Windows are
judged on the input, so removals don't depend on each other.

Odd rows: null and short texts lose nothing; a null id comes after all others; rows that share an
id don't repeat each other, so repeated rows stay alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import checkpointed
from crashlens.sources.sinks import run_folder


WINDOW = 50
ANCHOR = 20
LAST_ID = (1 << 63) - 1


def _digests(parts: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.array([xxh3_64_intdigest(part) for part in parts], dtype=np.uint64)


def _runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values (doubling the run covered in each step)."""
    found, covered, step, runs = None, 0, 1, values
    while length:
        if length & 1:
            found = runs if found is None else (
                found[:len(runs) - covered] * np.uint64(0x9E3779B97F4A7C15) + runs[covered:][:len(found)])
            covered += step
        length >>= 1
        if length:
            runs = (runs[:-step] * np.uint64(0xD6E8FEB86659FD93)) ^ (runs[step:] + np.uint64(step))
            step *= 2
    return found


def pieces(words: list[bytes], window: int = WINDOW, anchor: int = ANCHOR) -> list[tuple[int, int, int, int]]:
    """(first window, windows, anchor hash, hash of the words) of each piece of a text."""
    if len(words) < window:
        return []
    keys = _runs(_digests(words), anchor)
    keys ^= keys >> np.uint64(31)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    within = window - anchor + 1
    at = np.lib.stride_tricks.sliding_window_view(keys, within).argmin(axis=1) + np.arange(len(words) - window + 1)
    firsts = np.concatenate([[0], np.nonzero(np.diff(at))[0] + 1])
    counts = np.diff(np.append(firsts, len(at)))
    content = _digests([b" ".join(words[a:a + n + window - 1]) for a, n in zip(firsts.tolist(), counts.tolist())])
    return list(zip(firsts.tolist(), counts.tolist(), keys[at[firsts]].view(np.int64).tolist(),
                    content.view(np.int64).tolist()))


def _columns(rows: list[tuple], types: list[pa.DataType]) -> list[pa.Array]:
    return [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * len(types), types)]


def _all_pieces(plain: DataFrame, window: int, anchor: int) -> DataFrame:
    """The pieces of every document; ``before`` is the content of the piece before, 0 for the first."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, check, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                before = 0
                for piece in pieces((text.as_py() or b"").split(), window, anchor):
                    rows.append((doc, check, *piece, before))
                    before = piece[-1]
            yield pa.RecordBatch.from_arrays(
                _columns(rows, [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]),
                ["doc", "check", "first", "windows", "anchor", "content", "before"])

    return plain.mapInArrow(found, "doc long, check int, first int, windows int, anchor long, content long, before long")


def with_shared_anchors(every: DataFrame) -> DataFrame:
    """The pieces whose anchor several documents have. The others hold no repeated window, as equal
    windows have equal anchors."""
    shared = every.groupBy("anchor").agg(F.min("doc").alias("earliest"), F.max("doc").alias("last")).where("last > earliest")
    return every.join(shared, "anchor", "left_semi")


def compacted(repeated: DataFrame) -> DataFrame:
    """(anchor, content, windows) of every path: its first piece and the windows of all its pieces.

    ``repeated`` has a row for each piece found in several documents: its first occurrence
    (``source``), how often it occurs (``n``), and the least and greatest piece ``before`` it.
    """
    previous = repeated.select(F.col("content").alias("before"), F.col("n").alias("n_before"))
    continues = F.coalesce((F.col("before") == F.col("other_before")) & (F.col("n") == F.col("n_before")), F.lit(False))
    # Pieces of one path occur equally often and side by side, so they first occur in the same document.
    in_order = Window.partitionBy("source.doc", "source.check").orderBy("source.first")
    numbered = repeated.join(previous, "before", "left").withColumn("path", F.sum((~continues).cast("int")).over(in_order))
    return numbered.groupBy("source.doc", "source.check", "path").agg(
        F.min_by(F.struct("anchor", "content"), "source.first").alias("start"), F.sum("source.windows").cast("int").alias("windows")
    ).select("start.*", "windows")


def _looked_up(placed: DataFrame, window: int) -> DataFrame:
    """(doc, check, anchor, words, first, windows) of the ``spots`` of each document: a digest of the
    words of each spot, or of each window in it."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_digest

        for batch in batches:
            for doc, check, text, spots in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                words, rows = (text.as_py() or b"").split(), []
                for spot in spots.as_py():
                    first, windows, key = spot["first"], spot["windows"], spot["anchor"]
                    if spot["whole"]:
                        digest = hashlib.sha256(b" ".join(words[first:first + windows + window - 1])).digest()
                        rows.append((doc, check, key, digest, first, windows))
                    else:
                        rows += [(doc, check, key, xxh3_64_digest(b" ".join(words[at:at + window])), at, 1)
                                 for at in range(first, first + windows)]
                yield pa.RecordBatch.from_arrays(
                    _columns(rows, [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int32()]),
                    ["doc", "check", "anchor", "words", "first", "windows"])

    return placed.mapInArrow(found, "doc long, check int, anchor long, words binary, first int, windows int")


def repeats(plain: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc, check, spans) of documents with repeats; a span (first, windows) is a run of windows
    that also start in an earlier document. ``plain`` holds doc, check and text (binary)."""
    spark = plain.sparkSession
    # What is needed several times takes half the space of a checkpoint as Parquet.
    folder = run_folder(spark, "repeated_spans")
    _all_pieces(plain, window, anchor).write.parquet(f"{folder}/pieces")
    with_shared_anchors(spark.read.parquet(f"{folder}/pieces")).write.parquet(f"{folder}/shared")
    every = spark.read.parquet(f"{folder}/shared")
    piece = ["anchor", "content"]
    branching = every.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).where(
        "a != b").select("anchor", F.lit(True).alias("branches"))
    distinct = checkpointed(every.groupBy(*piece).agg(
        F.min(F.struct("doc", "check", "first", "windows")).alias("source"), F.max("doc").alias("last"),
        F.count(F.lit(1)).alias("n"), F.min("before").alias("before"), F.max("before").alias("other_before"))
        .join(branching, "anchor", "left").where("last > source.doc OR branches"))

    starts = compacted(distinct.where("last > source.doc")).select(*piece, F.col("windows").alias("length"), F.lit(None).cast("long").alias("source"))
    parting = distinct.where("branches").select(*piece, F.lit(None).cast("int").alias("length"), F.col("source.doc").alias("source"))
    spots = every.join(starts.unionByName(parting), piece).where("length IS NOT NULL OR doc = source").groupBy("doc", "check").agg(
        F.collect_set(F.struct("first", F.coalesce("length", "windows").alias("windows"), "anchor",
                               F.col("length").isNotNull().alias("whole"))).alias("spots"))
    _looked_up(plain.join(spots, ["doc", "check"]).select("doc", "check", "text", "spots"), window).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    earliest = words.groupBy("anchor", "words").agg(F.min("doc").alias("earliest"), F.max("doc").alias("last")).where(
        "last > earliest").drop("last")
    return words.join(earliest, ["anchor", "words"]).where("doc > earliest").groupBy("doc", "check").agg(
        F.collect_list(F.struct("first", "windows")).alias("spans"))


def drop_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW,
                 anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document, ``kept_text`` being the words
    that stay, joined by single spaces."""
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc"), F.hash(text).alias("check"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, spans in zip(batch.column(1), batch.column(2)):
                words = value.as_py().split()
                stays = np.ones(len(words), dtype=bool)
                for span in spans.as_py() or ():
                    stays[span["first"]:span["first"] + span["windows"] + window - 1] = False
                counts.append(len(words))
                removed.append(int(len(words) - stays.sum()))
                kept.append(b" ".join(words if stays.all() else [words[at] for at in np.nonzero(stays)[0]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    spans = repeats(plain, window, anchor)
    cut_docs = plain.join(spans, ["doc", "check"], "left").select("doc", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")
    return cut_docs.withColumn("doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")))
