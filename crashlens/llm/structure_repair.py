"""Repairing the turn structure of conversations at least cost.

A sound conversation has an optional system turn, then user and assistant turns in turn,
ending with the assistant; or no turn at all. Turns can be kept, given another role, deleted
or inserted. Blank turns and exact repeats must go; a turn that breaks off costs extra unless
it goes. The cheapest edits are a shortest path through the lattice of (turns read, last role
written), found by Dijkstra's search from both ends at once. The searches go on until every
cheapest crossing between them is known; among all cheapest paths the one whose edits' initials
(D, I, K, R) come first in ASCII order is taken.

Texts stay in their rows: a search sees two characters for each turn. Windows number and
compare turns, so a very long conversation is sorted on disk, not held in memory.

Odd rows: a null role or text counts as one space, which makes a blank turn; a null turn number
sorts first; turns of one number follow each other by role and text. Turns without a
conversation id belong to no conversation and are left out. A conversation without turns has
nothing to repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# The role last written, and which may follow it: nothing, system, user, assistant.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SOUND_ENDS = ("", "a")

SPACE = r"[\x20\x09-\x0D]"
BLANK, DUPLICATE, BROKEN_OFF, FINE = "b", "d", "t", "-"

Place = tuple[int, str]  # turns read, last role written


def edits(turns: str, place: Place) -> Iterator[tuple[int, str, Place]]:
    """(cost, initial, place reached) of every edit possible at ``place``."""
    read, last = place
    follows = FOLLOWS[last]
    for role in ROLES:
        if role in follows:
            yield INSERT, "I", (read, role)
    if 2 * read < len(turns):
        role, fault = turns[2 * read:2 * read + 2]
        yield DELETE, "D", (read + 1, last)
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED if fault == BROKEN_OFF else 0
            for wanted in follows:
                if wanted == role:
                    yield extra, "K", (read + 1, wanted)
                elif wanted in ROLES:
                    yield REROLE + extra, "R", (read + 1, wanted)


def edits_into(turns: str, place: Place) -> Iterator[tuple[int, str, Place]]:
    """(cost, initial, place left) of every edit that reaches ``place``."""
    for before in {(place[0] - back, last) for back in (0, 1) if place[0] >= back for last in FOLLOWS}:
        for cost, initial, reached in edits(turns, before):
            if reached == place:
                yield cost, initial, before


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, initials of the edits) that make ``turns`` sound: two characters for each turn, the
    first letter of its role and its fault."""
    n = len(turns) // 2
    start, ends = (0, ""), [(n, last) for last in SOUND_ENDS]
    # For each direction: costs settled, costs seen, and the heap, in the order of the turns.
    known: tuple[dict, dict] = ({}, {})
    seen: tuple[dict, dict] = ({start: 0}, dict.fromkeys(ends, 0))
    heaps = ([(0, 0, start)], [(0, -n, end) for end in ends])
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, place = heappop(heaps[side])
        if place in known[side]:
            continue
        known[side][place] = cost
        if place in known[1 - side]:
            best = min(best, cost + known[1 - side][place])
        for step, _, other in (edits_into if side else edits)(turns, place):
            if other in known[1 - side]:
                best = min(best, cost + step + known[1 - side][other])
            if cost + step < seen[side].get(other, float("inf")):
                seen[side][other] = cost + step
                heappush(heaps[side], (cost + step, -other[0] if side else other[0], other))

    forward, backward = known
    leads_on: set[Place] = set()  # settled from the start, and on a cheapest path

    def on_path(cost: float, place: Place) -> bool:
        return cost + backward.get(place, float("inf")) == best or (place in leads_on and forward[place] == cost)

    for place in reversed(forward):
        if on_path(forward[place], place) or any(
                on_path(forward[place] + step, other) for step, _, other in edits(turns, place)):
            leads_on.add(place)
    cost, place, initials = 0, start, []
    while cost < best or place not in ends:
        initial, cost, place = min((initial, cost + step, other) for step, initial, other in edits(turns, place)
                                   if on_path(cost + step, other))
        initials.append(initial)
    return cost, "".join(initials)


def written_turns(turns: str, initials: str) -> list[dict]:
    """The turns that the edits leave: which original one (from 1; None: inserted) and its new
    role (None: as it was)."""
    read, last, written = 0, "", []
    for initial in initials:
        read += initial != "I"
        if initial == "K":
            last = turns[2 * read - 2]
            written.append({"turn": read, "role": None})
        elif initial != "D":
            last = "a" if last == "u" else "u"
            written.append({"turn": None if initial == "I" else read, "role": ROLES[last]})
    return written


def numbered(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation (``at``, from 1), first fault, and whether its role may
    not follow the one before (``illegal``) or its number is a new one (``new_turn``)."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    order = [F.asc_nulls_first("turn"), "role", "text"]
    by_turn = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(*order)
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(by_turn), F.substring("role", 1, 1))
    before = F.lag("turn").over(by_turn)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), BROKEN_OFF).otherwise(FINE))
    return rows.select(
        "*", F.row_number().over(by_turn).alias("at"), fault.alias("fault"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & (before.isNull() | (before != F.col("turn")))).alias("new_turn"))


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def find_repairs(rows: DataFrame) -> DataFrame:
    """For each conversation of ``numbered`` turns: how many have each fault, the cost and initials
    of the cheapest edits (``audit``), and the turns these leave (``written``)."""
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - _count(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        _count(F.col("fault") == BLANK).alias("blank"), _count(F.col("fault") == DUPLICATE).alias("duplicate"),
        _count(F.col("fault") == BROKEN_OFF).alias("truncated"), _count(F.col("illegal")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("at", F.concat(initial, "fault").alias("code")))).alias("turns"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").to_pylist()
            repairs = [cheapest_edits(turns) for turns in codes]
            written = [written_turns(turns, audit) for turns, (_, audit) in zip(codes, repairs)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([cost for cost, _ in repairs], pa.int64()), pa.array([audit for _, audit in repairs], pa.string()),
                 pa.array(written, pa.list_(pa.struct({"turn": pa.int32(), "role": pa.string()})))],
                [*batch.schema.names[:-1], "cost", "audit", "written"])

    ids = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                        F.array_join("turns.code", "").alias("codes")).mapInArrow(
        repair, f"{ids}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                "written array<struct<turn:int,role:string>>")


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) after the edits; turns are numbered from 0, inserted ones are empty."""
    written = repairs.select("conv_id", F.posexplode("written").alias("turn", "edit")).select(
        "conv_id", "turn", F.col("edit.turn").alias("at"), F.col("edit.role").alias("new_role"))
    return written.join(rows.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
