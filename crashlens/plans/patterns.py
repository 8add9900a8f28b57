"""Combinations of circumstances that recur across crashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import vocab
from crashlens.functions import predicates as P
from crashlens.operators import reports
from crashlens.operators.joins import join_small
from crashlens.operators.materialise import materialised


def _named(name: str, column: str) -> Column:
    """``NAME=value``, or null where the value says nothing."""
    value = F.col(column).cast("string")
    return F.when(~value.isin(vocab.NOT_APPLICABLE, vocab.UNKNOWN, vocab.NOT_STATED), F.concat(F.lit(f"{name}="), value))


def crash_circumstances(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct sets of circumstances (``items``, ascending) with their ``crashes`` and ``fatal`` ones.

    Crashes with the same circumstances become one row here, so that what follows works on a
    table that hardly grows with the number of crashes.
    """
    report = reports.current_reports(crashes, ["CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID"]).select(
        "CRASH_ID", F.array(_named("WEATHER", "WTHR_COND_ID"), _named("LIGHT", "LIGHT_COND_ID"),
                            _named("SPEED_LIMIT", "CRASH_SPEED_LIMIT")).alias("_report"))
    unit = units.select("CRASH_ID", F.explode(F.array(
        _named("BODY", "VEH_BODY_STYL_ID"), _named("FACTOR", "CONTRIB_FACTR_1_ID"),
        _named("FACTOR", "CONTRIB_FACTR_2_ID"))).alias("_item"))
    vehicles = unit.where(F.col("_item").isNotNull()).groupBy("CRASH_ID").agg(F.collect_set("_item").alias("_units"))
    fatal = persons.where(P.is_killed()).select("CRASH_ID").distinct().withColumn("_fatal", F.lit(1))
    items = F.array_sort(F.array_compact(F.concat("_report", F.coalesce("_units", F.array().cast("array<string>")))))
    return (report.join(vehicles, "CRASH_ID", "left").join(fatal, "CRASH_ID", "left")
            .groupBy(items.alias("items")).agg(F.count(F.lit(1)).alias("crashes"), F.count("_fatal").alias("fatal")))


def _counts() -> list[Column]:
    return [F.sum("crashes").alias("crashes"), F.sum("fatal").alias("fatal")]


def crash_circumstance_patterns(crashes: DataFrame, units: DataFrame, persons: DataFrame, min_share: float = 0.01) -> DataFrame:
    """All sets of circumstances that at least ``min_share`` of all crashes have in full, with their
    crashes, fatal crashes and how much deadlier than average they are (``LIFT``).

    Sets grow by one circumstance at a time, each set from the part that precedes its last
    item, and only sets that recur often enough grow on: a set can't be more frequent than
    its parts. Every step counts with one aggregation, whatever the size of the sets.
    """
    baskets = materialised(crash_circumstances(crashes, units, persons))
    total, total_fatal = baskets.agg(*_counts()).first()
    often = F.col("crashes") / F.lit(total or 1) >= min_share
    single = baskets.select(F.explode("items").alias("item"), "crashes", "fatal").groupBy("item").agg(*_counts()).where(often)
    # At most (circumstances of a crash) / min_share items, however many crashes there are.
    items = sorted(row["item"] for row in single.select("item").collect())
    kept = F.array_intersect("items", F.array(*map(F.lit, items)).cast("array<string>"))
    # ``rest``: the items that may still be added to ``found`` in this basket.
    growing = materialised(baskets.groupBy(kept.alias("rest")).agg(*_counts())).withColumn("found", F.array().cast("array<string>"))
    frequent = []
    while True:
        grown = growing.select("found", "rest", F.posexplode("rest").alias("at", "item"), "crashes", "fatal").select(
            F.concat("found", F.array("item")).alias("found"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "crashes", "fatal")
        counted = materialised(grown.groupBy("found").agg(*_counts()).where(often))
        frequent.append(counted)
        if counted.isEmpty():
            break
        growing = materialised(join_small(grown.where(F.size("rest") > 0), counted.select("found"), ["found"]).groupBy(
            "found", "rest").agg(*_counts()))
    patterns = frequent[0]
    for more in frequent[1:]:
        patterns = patterns.unionByName(more)
    average = F.lit((total_fatal or 0) / (total or 1))
    return patterns.select(
        F.col("found").alias("CIRCUMSTANCES"), F.col("crashes").alias("CRASHES"), F.col("fatal").alias("FATAL_CRASHES"),
        F.when(average > 0, F.col("fatal") / F.col("crashes") / average).alias("LIFT"))
