"""Near-duplicate vectors against brute force, on made-up rows."""

import random

import numpy as np
import pytest

from crashlens.llm import vector_join

SCHEMA = "vec_id long, embedding array<double>, n_links string, component_id string, h1 string"


def _expected(rows, limit):
    """Links and components by comparing every row with every other."""
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    width = max(len(v) for (_, v), ok in zip(rows, usable) if ok)
    near = np.zeros((len(rows), len(rows)), dtype=bool)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows):
            if i != j and usable[i] and usable[j]:
                a_, b_ = (np.array(v + [0.0] * (width - len(v))) for v in (a, b))
                near[i, j] = a_ @ b_ / np.linalg.norm(a_) / np.linalg.norm(b_) >= limit
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i]] + [group[j] for j in near[i].nonzero()[0]]) for i in range(len(rows))]
    found = []
    for i, (vec_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        found.append((vec_id, int(near[i].sum()), min(ids, default=None)))
    return sorted(found, key=str)


@pytest.mark.parametrize("spread", [0.02, 0.12])
def test_links_are_those_of_brute_force(spark, monkeypatch, spread):
    # Intervals of four vectors, so that the sequence is split several times.
    monkeypatch.setattr(vector_join, "INTERVAL_BITS", 2)
    monkeypatch.setattr(vector_join, "PAIRS_PER_COPY", 3)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    rows = [(n, (centres[n % 12] + rng.normal(size=6) * spread * (n % 5)).tolist()) for n in range(150)]
    rows += [(1000 + n, rows[0][1]) for n in range(20)]  # copies
    rows += [(2000, None), (2001, []), (2002, [0.0] * 6), (2003, [1.0, None]), (2004, [float("nan"), 1.0]), (2005, [float("inf")]),
             (2006, [1e200, 1e200]), (2007, [1e-200, 1e-200]), (None, rows[3][1]), (5, rows[5][1]), (5, rows[5][1])]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    got = sorted((tuple(row) for row in vector_join.links(table).collect()), key=str)
    # Extreme lengths: brute force works on the same directions at a length it can square.
    plain = [(i, [1.0, 1.0] if v in ([1e200, 1e200], [1e-200, 1e-200]) else v) for i, v in rows]
    assert got == _expected(plain, 0.9)
    assert vector_join.links(table.limit(0)).count() == 0


def test_distant_intervals_are_skipped(spark):
    boxes = spark.createDataFrame([(n, [float(n)], [n + 0.5]) for n in range(64)], "at long, low array<double>, high array<double>")
    pairs = {tuple(row) for row in vector_join.close_intervals(boxes, 0.6, 6, 1).collect()}
    assert pairs == {(n, n) for n in range(64)} | {(n, n + 1) for n in range(63)}
