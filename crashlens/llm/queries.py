"""The text operators as queries over a folder of Parquet tables.

Each function takes ``(spark, base_dir)``, applies one operator with its production
parameters to the whole table and returns a lazy result with one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    byte_bpe, line_quality, repeated_spans, sharding, simhash, source_mixing, syncmers, toxicity, vector_join,
    warc)
from crashlens.llm.common import read
from crashlens.sources.sinks import run_folder

BPE_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 16


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BPE_FILE)


def line_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    judged = line_quality.judge(read(spark, base_dir, "documents"), into="quality")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")
    return judged.select("doc_id", *[F.col("quality")[c].alias(c) for c in names])


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    ids = byte_bpe.encode(docs, rank_file()).select("doc_id", "ids")
    return byte_bpe.decode(ids, rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), byte_bpe.id_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus mixed so that large sources weigh less, as whole shuffled documents."""
    return source_mixing.mix(read(spark, base_dir, "documents"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.components(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth document (by a hash of its id) is held out from
    learning, to measure how well the scores do."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    scores = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, for shards of nearly equal bytes."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return sharding.assign(docs, SHARDS).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def warc_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages written as WARC archives, as read back from them: one row for each record."""
    folder = run_folder(spark, "warc_records")
    manifest = warc.write(warc.record_chunks(read(spark, base_dir, "pages")), folder)
    return warc.read(manifest, folder, with_data=False).where("last").select(
        F.col("id").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to", "intact")


def without_repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once passages of 50 words or more that an earlier document
    holds are removed."""
    return repeated_spans.drop_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def syncmer_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they and the next
    document's are."""
    found = syncmers.compare_with_edits(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many near copies every embedding has, its group of near copies, and whether it is the one
    of the group that stays."""
    found = vector_join.links(read(spark, base_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
