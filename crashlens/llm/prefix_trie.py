"""The prefix trie of conversations, from the common prefixes of sorted neighbours.

Conversations that start with the same turns share a path of nodes from the root. Sorted by
their turns, the members of a node are neighbours, and two neighbours share as many nodes as
their longest common prefix (LCP) has turns. Union-find over these LCP edges, deepest first,
builds the trie from below: each merge is a node at which conversations part.

Each task does so for one run of the sorted sequence. Nodes on the path of the run's first or
last conversation may go on in the next run, so they stay open: the forest is contracted to
those two paths, with what hangs off each of their nodes. Neighbouring contracted forests are
then merged by the same union-find, many at a time, until one is left. A task holds one run, or
the outer paths of ``2**FAN_IN_BITS`` of them, however many conversations start alike.

Odd rows: turns without a conversation id belong to no conversation and are left out. A null
turn number sorts first; null role or text count as empty; rows of one turn number follow each
other by role and text, repeated rows all count. Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crashlens.llm.common import checkpointed
from crashlens.llm.streamed import ordered_digests
from crashlens.operators.joins import join_small

# Hex digits of a turn's digest (128 bits).
DIGEST = 32
FAN_IN_BITS = 8

_HANGING = ("n_convs", "conv_id", "n_children", "n_leaves", "saved")


def _struct(longs: str, texts: str = "", **others: pa.DataType) -> pa.DataType:
    return pa.struct([*[(name, pa.int64()) for name in longs.split()], *[(name, pa.string()) for name in texts.split()],
                      *others.items()])


# A row holds a finished node, an outer path, or the ids of conversations that end at an open node.
FOUND = pa.schema({
    "node": _struct("depth conv_id parent_conv_id n_convs n_children n_leaves saved_tokens", "ends_sha256 key parent_key"),
    "path": _struct("place side", "turns", chars=pa.list_(pa.int64()), hanging=pa.list_(_struct(" ".join(_HANGING)))),
    "ends": _struct("first_id", "key ids")})


@dataclass
class Part:
    """Neighbouring paths merged so far, seen at one node: what is known of it and below it."""

    first: int
    last: int
    depth: int
    n_convs: int = 0
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list = field(default_factory=list)
    children: list = field(default_factory=list)
    above: dict = field(default_factory=dict)  # depth -> what hangs off the path there

    def add(self, n_convs, conv_id, n_children, n_leaves, saved):
        self.n_convs += n_convs
        self.conv_id = conv_id if self.conv_id is None else self.conv_id if conv_id is None else min(self.conv_id, conv_id)
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    def state(self) -> tuple:
        return self.n_convs, self.conv_id, self.n_children, self.n_leaves, self.saved


def common_turns(a: str, b: str) -> int:
    """How many leading turns two paths share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * DIGEST] == b[:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


class Forest:
    """The union-find over one run of sorted paths. ``whole``: nothing lies beside the run.
    ``merged``: the paths are outer paths of earlier runs, not conversations."""

    def __init__(self, paths: list[str], chars: list[list[int]], parts: list[Part], whole: bool, merged: bool):
        self.paths, self.chars, self.parts, self.whole, self.merged = paths, chars, parts, whole, merged
        self.root = list(range(len(paths)))
        self.nodes: list[dict] = []
        self.ends: list[dict] = []
        self.outer: list[dict] = [{}, {}]
        self.keys: dict[int, list[str]] = {}

    def key(self, path: int, depth: int) -> str:
        """A name for the node at ``depth`` of an outer path, the same in every run."""
        if path not in self.keys:
            digest, self.keys[path] = hashlib.sha256(), []
            for at in range(0, len(self.paths[path]) + 1, DIGEST):
                self.keys[path].append(digest.hexdigest()[:DIGEST])
                digest.update(self.paths[path][at:at + DIGEST].encode())
        return self.keys[path][depth]

    def find(self, path: int) -> int:
        while self.root[path] != path:
            self.root[path] = path = self.root[self.root[path]]
        return path

    def is_open(self, part: Part) -> bool:
        return not self.whole and (part.first == 0 or part.last == len(self.paths) - 1)

    def leave_open(self, part: Part) -> None:
        """Keep what hangs off an outer path's node; the node's own numbers come later."""
        side = 0 if part.first == 0 else 1
        key = self.key(-side % len(self.paths), part.depth)
        self.outer[side][part.depth] = part.state()
        for node in part.children:
            node["parent_key"] = key
        if part.ends:
            self.ends.append({"key": key, "first_id": part.ends[0], "ids": ",".join(map(str, part.ends))})

    def finish(self, part: Part) -> dict:
        for node in part.children:
            node["parent_conv_id"] = part.conv_id
        last_text = self.chars[part.first][part.depth - 1] if part.depth else 0
        node = {"depth": part.depth, "conv_id": part.conv_id, "n_convs": part.n_convs, "n_children": part.n_children,
                "n_leaves": part.n_leaves or 1, "saved_tokens": part.saved + (part.n_convs - 1) * last_text}
        if self.merged:  # conversations that end here are looked up by the key
            node["key"] = self.key(part.first, part.depth)
        else:
            node["ends_sha256"] = hashlib.sha256(",".join(map(str, part.ends)).encode()).hexdigest()
        self.nodes.append(node)
        return node

    def climb(self, part: Part, depth: int) -> None:
        """Move up to ``depth``, finishing the nodes on the way."""
        while part.depth > depth:
            if self.is_open(part):
                self.leave_open(part)
                state, children = (0, None, 0, 0, 0), []
            else:
                node = self.finish(part)
                state, children = (part.n_convs, part.conv_id, 1, node["n_leaves"], node["saved_tokens"]), [node]
            part.depth -= 1
            part.n_convs, part.conv_id, part.n_children, part.n_leaves, part.saved = state
            part.children, part.ends = children, []
            if part.depth in part.above:
                part.add(*part.above.pop(part.depth))

    def merge(self, a: int, b: int) -> None:
        """Both parts are at the same node: make them one."""
        left, right = self.parts[a], self.parts[b]
        left.add(*right.state())
        left.last = right.last
        left.ends += right.ends
        small, large = sorted((left.children, right.children), key=len)
        large += small
        left.children = large
        for depth, state in right.above.items():
            if depth in left.above:
                both = Part(0, 0, 0)
                both.add(*left.above[depth])
                both.add(*state)
                state = both.state()
            left.above[depth] = state
        self.root[b] = a

    def build(self) -> None:
        shared = [common_turns(a, b) for a, b in zip(self.paths, self.paths[1:])]
        for edge in sorted(range(len(shared)), key=lambda edge: -shared[edge]):
            a, b = self.find(edge), self.find(edge + 1)
            self.climb(self.parts[a], shared[edge])
            self.climb(self.parts[b], shared[edge])
            self.merge(a, b)
        top = self.parts[self.find(0)]
        self.climb(top, 0)
        if self.whole:
            self.finish(top)
        else:
            self.leave_open(top)

    def outer_paths(self, place: int) -> Iterator[dict]:
        for side, path in ((0, 0), (1, len(self.paths) - 1)):
            if self.outer[side]:
                nothing = (0, None, 0, 0, 0)
                states = [self.outer[side].get(depth, nothing) for depth in range(len(self.chars[path]) + 1)]
                yield {"place": place, "side": side, "turns": self.paths[path], "chars": self.chars[path],
                       "hanging": [dict(zip(_HANGING, s)) for s in states]}

    def rows(self, place: int) -> pa.RecordBatch:
        self.build()
        found = [{"node": node} for node in self.nodes] + [{"ends": ends} for ends in self.ends]
        return pa.RecordBatch.from_pylist(found + [{"path": path} for path in self.outer_paths(place)], FOUND)


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, chars): each conversation's turns as joined digests, and their lengths.

    Only digests and lengths are brought together, never texts.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGEST)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), digest.alias("digest"),
                                                                 F.length(text).cast("long").alias("chars")).alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.array_join("turns.digest", "").alias("turns"), F.col("turns.chars").alias("chars"))
    if conversations is None:
        return whole
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(whole, "conv_id", "left").select(
        "conv_id", F.coalesce("turns", F.lit("")).alias("turns"), F.coalesce("chars", F.array().cast("array<long>")).alias("chars"))


def _first_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if batch.num_rows:
            ids, paths, chars = (batch.column(name).to_pylist() for name in ("conv_id", "turns", "chars"))
            parts = [Part(i, i, len(chars[i]), 1, ids[i], ends=[ids[i]]) for i in range(len(ids))]
            yield Forest(paths, chars, parts, whole=False, merged=False).rows(partition << 32 | number)


def _merged_forests(whole: bool):
    def merge(group: pa.Table) -> pa.Table:
        rows = group.sort_by([("place", "ascending"), ("side", "ascending")]).to_pylist()
        parts = []
        for i, row in enumerate(rows):
            states = [tuple(state.values()) for state in row["hanging"]]
            parts.append(Part(i, i, len(row["chars"]), *states[-1], above=dict(enumerate(states[:-1]))))
        forest = Forest([row["turns"] for row in rows], [row["chars"] for row in rows], parts, whole, merged=True)
        return pa.Table.from_batches([forest.rows(rows[0]["place"] >> FAN_IN_BITS)])
    return merge


def nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: every distinct sequence of first turns, from the empty one.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) adds those without
    turns. ``conv_id`` is the node's smallest member, ``parent_conv_id`` its parent's (null at the
    root), ``n_convs`` its members, ``n_children`` its children, ``n_leaves`` the childless nodes
    of its subtree, ``saved_tokens`` the characters of its subtree's texts that need not be
    processed again when shared turns are kept, and ``ends_sha256`` a digest of the ids of
    conversations that end there, ascending and joined by commas.
    """
    order = ["turns", "conv_id"]  # copies of one conversation may fill several runs
    ordered = checkpointed(sequences(turns, conversations)).repartitionByRange(*order).sortWithinPartitions(*order)
    found = checkpointed(ordered.mapInArrow(_first_forests, from_arrow_schema(FOUND)))
    forests = [found]
    paths = found.where("path IS NOT NULL").select("path.*")
    last = paths.agg(F.max(F.shiftright("place", 32)).alias("partition"),
                     F.max(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF))).alias("own")).first()
    if last["own"] is not None:
        own_bits = last["own"].bit_length()
        paths = paths.withColumn("place", F.shiftleft(F.shiftright("place", 32), own_bits) + F.col("place").bitwiseAND(
            F.lit(0xFFFFFFFF)))
        bits = own_bits + last["partition"].bit_length()
        while True:
            bits -= FAN_IN_BITS
            merged = checkpointed(paths.groupBy(F.shiftright("place", FAN_IN_BITS)).applyInArrow(
                _merged_forests(whole=bits <= 0), from_arrow_schema(FOUND)))
            forests.append(merged)
            if bits <= 0:
                break
            paths = merged.where("path IS NOT NULL").select("path.*")

    made = forests[0]
    for merged in forests[1:]:
        made = made.union(merged)
    every = made.where("node IS NOT NULL").select("node.*")
    keyed = every.where("key IS NOT NULL")
    ends = ordered_digests(made.where("ends IS NOT NULL").select("ends.*"), "key", ["first_id"], "ids", ",")
    named = every.where("key IS NULL").unionByName(keyed.drop("ends_sha256").join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("sha256"))
    # Few nodes are keyed (the runs' outer paths), but the root or a common first turn has very many children.
    parents = keyed.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found_id"))
    return join_small(named, parents, ["parent_key"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
