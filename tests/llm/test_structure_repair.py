"""Structure repair against a plain search over whole edit strings, on made-up turns."""

import random

from crashlens.llm import structure_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, at string, fault string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _plain(turns: str) -> tuple[int, str]:
    """The least (cost, initials), kept as whole strings turn by turn."""
    def with_inserts(best):
        for _ in range(4):
            for last, (cost, done) in list(best.items()):
                for role in set(NEXT[last]) & set("ua"):
                    best[role] = min(best.get(role, (99_999, "")), (cost + 3, done + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for at in range(0, len(turns), 2):
        role, fault = turns[at:at + 2]
        after = {}
        for last, (cost, done) in best.items():
            steps = [(4, "D", last)]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                steps += [(extra, "K", role)] if role in NEXT[last] else []
                steps += [(extra + 3, "R", other) for other in NEXT[last] if other != role and other in "ua"]
            for step, initial, reached in steps:
                after[reached] = min(after.get(reached, (99_999, "")), (cost + step, done + initial))
        best = with_inserts(after)
    return min(best[last] for last in ("", "a") if last in best)


def test_cheapest_edits_are_the_least_of_all():
    draw = random.Random(8)
    for length in range(12):
        for _ in range(200):
            turns = "".join(draw.choice("suax ") + draw.choice("----tbd") for _ in range(length))
            assert repair.cheapest_edits(turns) == _plain(turns), turns
    long = "".join(draw.choice("sua") + draw.choice("---tbd") for _ in range(3000))
    assert repair.cheapest_edits(long)[0] == _plain(long)[0]


def test_repaired_conversations(spark):
    rows = [  # made-up turns, some damaged on purpose
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, None, "assistant", "Hello!"), (2, 5, "assistant", "Hello!"), (2, 8, "user", "And"), (2, 9, None, "Yes."),
        (3, 1, "user", None), (3, 1, "user", " \t\n"), (None, 1, "user", "Nobody's.")]
    table = repair.numbered(spark.createDataFrame([(*row, "a", "f") for row in rows], SCHEMA))
    found = repair.find_repairs(table)
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert sorted(tuple(row[name] for name in names) for row in found.collect()) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 0, 1, 1, 2, *_plain("a-adut -")), (3, 0, 2, 0, 0, 1, 8, "DD")]
    turns = [tuple(row) for row in repair.repaired_turns(table, found).orderBy("conv_id", "turn").collect()]
    assert turns[:3] == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]
    assert [turn[2] for turn in turns if turn[0] == 2] == ["user", "assistant"] * (len(turns[3:]) // 2)
    assert not any(turn[0] == 3 for turn in turns)
    empty = repair.numbered(spark.createDataFrame([], SCHEMA))
    assert repair.repaired_turns(empty, repair.find_repairs(empty)).count() == 0
