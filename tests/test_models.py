"""Crash models meet their held-out quality bars (area under the ROC curve)."""

from crashlens import queries
from crashlens.sources.tables import dedup_by_unit


def test_persons_are_shuffled_once_for_duplicates_and_units(spark):
    persons = spark.createDataFrame([(1, 1, "A"), (1, 1, "A"), (1, 2, "A")], "CRASH_ID long, UNIT_NBR int, NAME string")
    units = spark.createDataFrame([(1, 1, "CAR")], "CRASH_ID long, UNIT_NBR int, BODY string")
    joined = dedup_by_unit(persons).join(units.hint("merge"), ["CRASH_ID", "UNIT_NBR"], "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 1, "A", "CAR"), (1, 2, "A", None)]
