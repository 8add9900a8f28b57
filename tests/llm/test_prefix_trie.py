"""The prefix trie against brute force, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from crashlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string"


def _expected(conversations: dict[int, list[tuple[str, str]]]):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    digest = {node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() for node in members}
    return sorted(((m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node],
                    saved[node], digest[node]) for node, m in members.items()), key=str)


@pytest.mark.parametrize("batch, fan_in", [(10_000, 8), (3, 2)])
def test_nodes_are_those_of_brute_force(spark, monkeypatch, batch, fan_in):
    # With short runs, one conversation's copies and most paths cross several of them.
    monkeypatch.setattr(prefix_trie, "FAN_IN_BITS", fan_in)
    draw = random.Random(3)
    conversations = {n: [(draw.choice(["user", "assistant"]), draw.choice(["", "Hi.", "Größe 𝒳"])) for _ in range(draw.randrange(7))]
                     for n in range(300)}
    conversations |= {n: [("user", "The same.")] * 4 for n in range(300, 400)}
    conversations |= {400: [("user", "Hi.")] * 150, 401: [("user", "Hi.")] * 149}
    rows = [(conv, None if turn == 0 else turn, role or None, text or None, "n", "p")
            for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "Nobody's.", "n", "p"))
    draw.shuffle(rows)
    ids = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = sorted((tuple(row) for row in prefix_trie.nodes(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == _expected(conversations)


def test_without_conversations(spark):
    assert prefix_trie.nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie.nodes(spark.createDataFrame([(None, 0, "user", "x", "", "")], SCHEMA)).count() == 0
