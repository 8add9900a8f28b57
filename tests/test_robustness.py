"""Unfinished loops, half-written merges, empty extracts and digit-only text."""

import pytest
from pyspark.sql import functions as F
from crashlens.operators import graph
from crashlens.operators.graph import linked_components
from crashlens.plans import builds
from crashlens.sources import sinks
from crashlens.sources.tables import contract_schema, read_table


def test_unfinished_component_search_raises(spark):
    chain = spark.createDataFrame([(i, i + step) for i in range(40) for step in (0, 1)], "VALUE long, CRASH_ID long")
    with pytest.raises(RuntimeError, match="still changed"):
        linked_components(chain, max_rounds=1)
    assert linked_components(chain).select("GROUP_ID").distinct().count() == 1


def test_merge_goes_on_after_a_half_written_version(spark, data_dir, scratch):
    crashes = read_table(spark, f"{data_dir}/sf0.001", "crashes")
    table = builds.CrashStateTable(spark, f"{scratch}/state")
    # An attempt that stopped before it was logged leaves a folder behind.
    sinks.write_parquet(crashes.limit(5).withColumn("BUCKET", F.lit(0)), f"{table.path}/v00001-stopped", ["BUCKET"])
    assert table.merge(crashes) == 1
    assert table.merge(crashes) == 2
    assert table.current().count() == crashes.select("CRASH_ID").distinct().count()


def test_an_empty_extract_validates(spark, data_dir, scratch):
    for name in ("crashes", "units", "damages"):
        rows = read_table(spark, f"{data_dir}/sf0.001", name)
        (rows.limit(0) if name == "damages" else rows).write.parquet(f"{scratch}/in/{name}.parquet")
    builds.validate_crash_extracts(spark, f"{scratch}/in", f"{scratch}/out", tables=("units", "damages")).collect()
    assert builds.validated_rows(spark, f"{scratch}/out", "damages").count() == 0
    assert builds.quarantined_rows(spark, f"{scratch}/out", "damages").count() == 0


def test_inferred_text_keeps_leading_zeros(spark, scratch):
    # A made-up unit whose VIN and colour consist of digits.
    row = {"CRASH_ID": 1, "UNIT_NBR": 1, "VIN": "00123456789012345", "VEH_COLOR_ID": "098"}
    schema = contract_schema("units")
    unit = spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)
    sinks.write_csv(unit, f"{scratch}/units.csv")
    got = read_table(spark, scratch, "units", fmt="csv", infer_schema=True).first()
    assert (got["VIN"], got["VEH_COLOR_ID"], got["CRASH_ID"]) == ("00123456789012345", "098", 1)


def test_component_rounds_leave_out_what_links_nothing(spark, monkeypatch):
    kept = []
    materialise = graph._materialise
    monkeypatch.setattr(graph, "_materialise", lambda df: kept.append(materialise(df)) or kept[-1])
    pairs = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 9), ("d", 9)], "VALUE string, CRASH_ID long")
    assert {tuple(r) for r in linked_components(pairs).collect()} == {(1, 1), (2, 1), (3, 1), (9, 9)}
    assert len(kept) > 2 and all(df.where("_n = 9").isEmpty() for df in kept[1:])
