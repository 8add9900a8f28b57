"""From raw documents to token ids: quality rules, line and document de-duplication, mixing
sources and byte-level BPE.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, base_dir)`` and returns what
the next one works on: the columns of ``documents``, with rows and texts as the stage leaves
them. The last stage returns each document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import byte_bpe, line_quality, line_templates, simhash, source_mixing
from crashlens.llm.common import read
from crashlens.llm.queries import rank_file
from crashlens.sources.sinks import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return line_quality.keep_clean(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    thinned = line_templates.drop_recurring_lines(docs, into="n_dropped")
    return thinned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, shuffled."""
    return source_mixing.mix(docs, into="copy").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again (``round_trip``)."""
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), rank_file(), into="ids")
    decoded = byte_bpe.decode(encoded, rank_file(), into="decoded")
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = read(spark, base_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
