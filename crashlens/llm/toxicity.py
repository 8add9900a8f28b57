"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes ratios.

Texts are lower-cased and everything but letters becomes a space, so symbols strewn into
words don't hide them. The n-grams of a text are hashed to buckets. From labelled texts, each
bucket gets its log-count ratio (how much likelier it is in toxic texts); the buckets that
tell most are the features, a text's value being the ratio where it has the n-gram and 0
elsewhere. Logistic regression learns their weights.

Learning uses at most ``MAX_LABELLED`` labelled texts, chosen by a hash of their ids, so its
cost is fixed; scoring streams over all texts and shuffles nothing.

Odd rows: a null text counts as empty; texts without n-grams get the score of a text without
any feature; null labels are ignored and repeated ones count once (toxic if any says so). Without
labelled texts of both kinds, every score is the share of toxic ones (0 without any).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import checkpointed

SIZES = (3, 4, 5)
BUCKET_BITS = 18
MAX_LABELLED = 20_000
FEATURES = 1000
REGULARISATION = 0.002

_LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(0x300)], dtype=np.uint32)


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of each n-gram of ``text``, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where(codes < len(_LETTERS), _LETTERS[np.minimum(codes, len(_LETTERS) - 1)], codes)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])].astype(np.uint64)
    found = []
    for size in SIZES:
        if len(codes) >= size:
            mixed = np.full(len(codes) - size + 1, size, dtype=np.uint64)
            for at in range(size):
                mixed = mixed * np.uint64(0x100000001B3) + codes[at:len(codes) - size + 1 + at]
            found.append((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, dtype=np.int64)


class Model:
    """Feature buckets with their log-count ratios and learnt weights."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray, weights: np.ndarray, intercept: float):
        self.weights = np.zeros(1 << BUCKET_BITS)
        self.weights[buckets] = ratios * weights
        self.intercept = intercept

    def score(self, text: str) -> float:
        buckets = ngram_buckets(text)
        has = np.unique(buckets[self.weights[buckets] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[has].sum(), -500, 500))))


def _labelled_texts(docs: DataFrame, labels: DataFrame, label: str, text: str, doc_id: str, limit: int) -> DataFrame:
    """(text, toxic) of at most ``limit`` labelled documents. The chosen ids are few enough to
    send to every executor, so documents stay where they are."""
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("chosen")).agg(
        F.max(label).cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("chosen"), "chosen").limit(limit)
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("chosen")).select("text", "toxic")


def _bucket_counts(texts: DataFrame) -> DataFrame:
    """(bucket, toxic, clean): how many texts of either kind have an n-gram of the bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[toxic][np.unique(ngram_buckets(text.as_py() or ""))] += 1
        seen = np.nonzero(counts.any(axis=0))[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1][seen]), pa.array(counts[0][seen])],
                                         ["bucket", "toxic", "clean"])

    schema = "bucket long, toxic long, clean long"
    return texts.mapInArrow(counted, schema).groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", doc_id: str = "doc_id",
          max_labelled: int = MAX_LABELLED, features: int = FEATURES) -> Model:
    """A model learnt from the documents that ``labels`` (doc_id, label 0 or 1) names."""
    texts = checkpointed(_labelled_texts(docs, labels, label, text, doc_id, max_labelled).repartition(8))
    kinds = {row["toxic"]: row["n"] for row in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    none = np.zeros(0, dtype=np.int64)
    if not toxic or not clean:
        return Model(none, none, none, 500.0 if toxic else -500.0)
    in_toxic, in_clean = (F.col("toxic") + 1) / (toxic + 2), (F.col("clean") + 1) / (clean + 2)
    ratio = F.log(in_toxic / in_clean)
    best = (_bucket_counts(texts).select("bucket", ratio.alias("ratio"), ((in_toxic - in_clean) * ratio).alias("tells"))
            .orderBy(F.desc("tells"), "bucket").limit(features).toPandas())
    buckets, ratios = best["bucket"].to_numpy(np.int64), best["ratio"].to_numpy(np.float64)
    column = np.full(1 << BUCKET_BITS, -1)
    column[buckets] = np.arange(len(buckets))

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                values = np.zeros((len(part), len(buckets)))
                for row, one in enumerate(part.column(0)):
                    has = column[ngram_buckets(one.as_py() or "")]
                    has = has[has >= 0]
                    values[row, has] = ratios[has]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(buckets)),
                                                 pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(1).cast(pa.float64()), lists], ["label", "values"])

    rows = texts.mapInArrow(valued, "label double, values array<double>").select(
        "label", array_to_vector("values").alias("features"))
    fitted = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=100).fit(rows)
    return Model(buckets, ratios, fitted.coefficients.toArray(), float(fitted.intercept))


def score(docs: DataFrame, model: Model, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, score) of every document; a higher score (0 to 1) means likelier toxic."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")
