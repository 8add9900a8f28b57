"""Operators checked directly against plain Python on made-up rows."""

import random

import numpy as np

from crashlens.operators.order_stats import exact_median
from crashlens.operators.reports import current_reports, first_reports
from crashlens.sources.tables import contract_schema


def test_exact_median_matches_numpy(spark):
    rng = random.Random(5)
    rows = []
    # Made-up groups: a hot group holding most rows, small odd and even groups, a null
    # group, negative values, repeated values and a group whose values are all null.
    for g, n in (("hot", 5001), ("odd", 7), ("even", 8), (None, 4), ("one", 1)):
        for _ in range(n):
            rows.append((g, rng.choice([rng.randint(-10**12, 10**12), rng.randint(-3, 3)])))
    rows += [("empty", None), ("odd", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if values:
            expected[g] = float(np.median(np.array(values, dtype=np.float64)))
    assert set(got) == set(expected)
    for g, value in expected.items():
        assert got[g] == value, (g, got[g], value)


def test_report_selection_settles_ties(spark):
    schema = contract_schema("crashes")
    # Made-up reports of one crash: same report time, one without a county.
    t0, t1 = "2020-01-01 10:00:00", "2020-01-02 10:00:00"
    rows = [
        (1, t0, t1, None, "A", 1.0, 2.0, 30, "CLEAR", "DAYLIGHT"),
        (1, t0, t1, 7, "A", 1.0, 2.0, 30, "CLEAR", "DAYLIGHT"),
        (1, None, t0, 9, "A", 1.0, 2.0, 30, "CLEAR", "DAYLIGHT"),
        (2, t0, t1, 3, "B", None, None, -1, "RAIN", "DARK"),
        (2, t0, t1, 3, "B", None, None, -1, "RAIN", "DARK"),
    ]
    df = spark.createDataFrame(
        rows,
        "CRASH_ID long, CRASH_TS string, RPT_TS string, CNTY_ID int, CITY_NAME string, LATITUDE double, "
        "LONGITUDE double, CRASH_SPEED_LIMIT int, WTHR_COND_ID string, LIGHT_COND_ID string")
    df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    current = {r["CRASH_ID"]: r for r in current_reports(df).collect()}
    assert current[1]["CNTY_ID"] == 7 and current[2]["CNTY_ID"] == 3
    first = {r["CRASH_ID"]: r for r in first_reports(df).collect()}
    assert first[1]["CNTY_ID"] == 9 and first[1]["CRASH_TS"] is None


def test_join_small_broadcast_and_shuffle_agree(spark):
    from crashlens.operators.joins import join_small

    # Made-up keys, with a null key that must match only when the join is null-safe.
    large = spark.createDataFrame([(k % 7 if k % 5 else None, k) for k in range(200)], "g int, x int")
    small = spark.createDataFrame([(g, g * 10) for g in range(5)] + [(None, -1)], "g int, y int")
    for null_safe in (False, True):
        for how in ("inner", "left", "left_semi"):
            wide = join_small(large, small, ["g"], how, max_rows=100, null_safe=null_safe)
            narrow = join_small(large, small, ["g"], how, max_rows=1, null_safe=null_safe)
            assert wide.columns == narrow.columns
            assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0
    matched = join_small(large, small, ["g"], "left_semi", null_safe=True).where("g IS NULL").count()
    assert matched == sum(1 for k in range(200) if k % 5 == 0)
