"""The text operators on small made-up rows, against plain Python versions of what they compute."""

import base64
import hashlib
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from crashlens.llm import (
    byte_bpe, line_quality, repeated_spans, sharding, simhash, source_mixing, syncmers, toxicity, warc)

SCHEMA = "doc_id long, text string, source string, quality string, shard string, ids string"
WORDS = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=3)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def texts():
    passage = prose(99, 60)
    return ([None, "", " \n\t ", "One.", prose(1, 3000)] + [prose(2, 80)] * 6
            + [f"{prose(n, 30)} {passage} {prose(n + 50, 20)}\nShared line {n} of all.\n{prose(n + 90, 12)}" for n in range(12)])


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, one repeated row, a null id and columns named like results."""
    rows = [(n, text, None if n % 5 == 0 else "a", "q", "s", "i") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[6], (None, "No id here.", "b", None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_quality(docs, empty):
    got = {r["doc_id"]: r["quality"] for r in line_quality.judge(docs).collect()}
    assert not any(got[n]["kept"] for n in (0, 1, 2, 3)) and got[4]["kept"] and got[4]["clean_text"] == prose(1, 3000)
    assert line_quality.keep_clean(docs).columns == docs.columns
    assert line_quality.judge(empty).count() == 0


def test_lines_that_fail_and_repeats(spark):
    lines = ["Home | News | About", "BUY!! NOW!! HERE!!", "All rights reserved.", "A plain line, with words.", ""]
    got = spark.createDataFrame([(x,) for x in lines], "x string").select(line_quality.line_fails(F.col("x"))).collect()
    assert [r[0] for r in got] == [True, True, True, False, False]
    text = "a b c d e f a b c d e g\nx\nx"
    row = line_quality.judge(spark.createDataFrame([(text,)], "text string")).first()["quality"]
    assert (row["n_repeat_words"], row["n_dup_lines"], row["n_words"]) == (10, 1, 14)


def test_byte_bpe_is_tiktoken(spark, docs, empty):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = spark.createDataFrame([("a\0 b",), ("  x \n\n y\x85",), ("né 𝒳 12's",), (None,)], "text string")
    for table in (docs.select("text"), odd):
        for row in byte_bpe.decode(byte_bpe.encode(table, path), path).collect():
            assert row["ids"] == reference.encode_ordinary(row["text"] or "")
            assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert byte_bpe.encode(empty, path).count() == 0


def test_mixing_reaches_its_weights(spark, docs, empty):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    counts = {r[0]: r[1] for r in source_mixing.mix(rows, {"small": 1, "large": 1}).groupBy("source").count().collect()}
    assert abs(counts["small"] - 10000) < 400 and abs(counts["large"] - 10000) < 400
    mixed = source_mixing.mix(docs, scale=3.0)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.where("source IS NULL").count() > 0
    assert sorted(mixed.collect(), key=str) == sorted(source_mixing.mix(docs, scale=3.0).collect(), key=str)
    assert source_mixing.mix(empty).count() == 0


@pytest.mark.parametrize("crowded", [1000, 2])
def test_simhash_components(spark, texts, empty, crowded):
    rng = random.Random(4)
    near = [" ".join(w if rng.random() > 0.004 else "new" for w in prose(7, 600).split()) for _ in range(30)]
    every = texts + near
    table = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    prints = [simhash.fingerprint((t or "").encode()) & (2**64 - 1) for t in every]
    label = list(range(len(every)))
    for _ in every:
        label = [min(label[b] for b in range(len(every)) if (prints[a] ^ prints[b]).bit_count() <= 3) for a in range(len(every))]
    got = {r["doc_id"]: r["component_id"] for r in simhash.components(table, crowded=crowded).collect()}
    assert [got[n] for n in range(len(every))] == label
    assert simhash.components(empty).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id BETWEEN 5 AND 10").count() == 1


def test_one_document_stays_whatever_the_ids(spark):
    """Made-up rows: texts without ids, different texts that share an id, and copies of both."""
    rows = [(None, prose(n, 60)) for n in range(5)] * 2 + [(7, prose(n, 60)) for n in range(5, 10)] * 2 + [(8, prose(5, 60))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted((prose(n, 60), None if n < 5 else 7) for n in range(10))


def test_repeated_spans(docs, texts, empty):
    seen: set[tuple] = set()
    expected = {}
    for number, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[a:a + 50]) for a in range(len(words) - 49)]
        gone = {at for a, window in enumerate(windows) if window in seen for at in range(a, a + 50)}
        seen.update(windows)
        expected[number] = (len(words), " ".join(w for at, w in enumerate(words) if at not in gone))
    got = repeated_spans.drop_repeats(docs).where("doc_id IS NOT NULL").collect()
    assert len(got) == len(texts) + 1 and all((r["n_words"], r["kept_text"]) == expected[r["doc_id"]] for r in got)
    assert repeated_spans.drop_repeats(empty).count() == 0


def test_repeated_spans_in_tangled_texts(spark):
    """Made-up texts of few words, where paths branch, loop and run into themselves."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abc", k=draw.randrange(60))) for _ in range(60)]
    texts += ["a b " * 40, "a b " * 30, texts[3] + " x " + texts[3], texts[7]] + [" ".join(WORDS[n:n + 90]) for n in range(0, 300, 30)]
    seen: set[tuple] = set()
    expected = {}
    for number, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[a:a + 9]) for a in range(len(words) - 8)]
        gone = {at for a, window in enumerate(windows) if window in seen for at in range(a, a + 9)}
        seen.update(windows)
        expected[number] = " ".join(w for at, w in enumerate(words) if at not in gone)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["kept_text"] for r in repeated_spans.drop_repeats(rows, window=9, anchor=3).collect()} == expected


def test_only_pieces_whose_anchor_is_shared_are_compared(spark):
    """Made-up pieces: anchor 1 is found in two documents, anchor 2 twice in one, anchor 3 once."""
    every = spark.createDataFrame([(5, 1, 10), (6, 1, 11), (6, 2, 12), (6, 2, 13), (7, 3, 14)], "doc long, anchor long, content long")
    assert sorted(tuple(r) for r in repeated_spans.with_shared_anchors(every).select("doc", "content").collect()) == [(5, 10), (6, 11)]


def test_a_shared_passage_is_one_path(spark):
    """Made-up pieces: 2 and 3 follow 1 in both documents, 4 also occurs elsewhere."""
    rows = [(piece, (1, 0, 10 * piece, 10), n, before, before) for piece, n, before in ((1, 2, 0), (2, 2, 1), (3, 2, 2), (4, 3, 3))]
    repeated = spark.createDataFrame([(7, *row) for row in rows], "anchor long, content long, source struct<doc: long, check: int, "
                                     "first: int, windows: int>, n long, before long, other_before long")
    assert sorted(tuple(r) for r in repeated_spans.compacted(repeated).collect()) == [(7, 1, 30), (7, 4, 10)]


def test_shards_are_even_though_a_text_holds_a_third(spark, docs, empty):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(
        F.concat(F.lit("text "), F.col("id") % 100003)).alias("text"))
    got = sharding.assign(rows, 8).groupBy("shard").agg(F.sum(F.octet_length("text") + 1).alias("bytes"),
                                                        F.count_distinct("slot").alias("n"), F.max("slot").alias("last")).collect()
    sizes = [r["bytes"] for r in got]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes) and all(r["n"] == r["last"] + 1 for r in got)
    assert sharding.assign(docs, 4).count() == docs.count() and sharding.assign(empty, 4).count() == 0


def test_syncmer_fingerprints(docs, texts, empty):
    got = {r["doc_id"]: r for r in syncmers.compare_with_edits(docs).collect()}
    text = texts[4]
    assert got[4]["edited_text"] == text[:len(text) - len(text) // 4] + texts[5][:len(text) // 4]
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[5]["near_next"] == 1.0 and got[0]["fingerprint"] == ""
    assert got[4]["near_edited"] > 0.5 > got[4]["near_next"] and syncmers.compare_with_edits(docs).count() == docs.count()
    assert syncmers.compare_with_edits(empty).count() == 0


def test_warc_round_trip(spark, scratch):
    # Made-up pages: copies, an empty and a null page, an odd URL and one of several chunks.
    pages = [(1, "http://a/", "x" * 2500), (2, "http://b/ \r\nc", "same"), (3, None, "same"), (4, "http://d/", ""), (5, "http://e/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write(warc.record_chunks(table, chunk_bytes=1000), scratch)
    rows = warc.read(manifest, scratch, chunk_bytes=1000).orderBy("id", "chunk").collect()
    assert [(r["id"], r["type"], r["refers_to"]) for r in rows if r["last"]] == [
        (1, "response", None), (2, "response", None), (3, "revisit", 2), (4, "response", None), (5, "revisit", 4)]
    assert b"".join(bytes(r["data"]) for r in rows if r["id"] == 1) == b"x" * 2500 and len([r for r in rows if r["id"] == 1]) == 3
    assert all(r["intact"] and r["digest"] == base64.b32encode(hashlib.sha1((pages[r["id"] - 1][2] or "").encode()).digest()).decode()
               for r in rows if r["last"])


def test_warc_folders_by_their_names_in_spark():
    names = {"s3a://bucket/a": "s3://bucket/a", "dbfs:/mnt/a": "file:///dbfs/mnt/a", "file:/tmp/a": "file:///tmp/a", "hdfs://host/a": "hdfs://host/a"}
    assert {name: warc.store_uri(name) for name in names} == names


def test_toxicity_on_held_out_texts(spark, docs, empty):
    rows = [(n, prose(n, 60) + (" you utter blockhead!" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, model).collect()}
    assert all((scores[n] > 0.5) == (n % 4 == 0) for n in range(300, 400))
    assert toxicity.score(docs, model).count() == docs.count()
    assert toxicity.train(empty, table.limit(0)).score("any") < 0.01
