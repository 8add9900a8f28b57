"""Approximate, sampled, graph and clustering queries checked against brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from crashlens import queries

CURRENT_REPORTS = """
SELECT * FROM crashes
QUALIFY row_number() OVER (
  PARTITION BY CRASH_ID
  ORDER BY RPT_TS DESC, CRASH_TS DESC NULLS LAST, CNTY_ID DESC NULLS LAST,
           CRASH_SPEED_LIMIT DESC NULLS LAST, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST,
           CITY_NAME DESC NULLS LAST, WTHR_COND_ID DESC NULLS LAST, LIGHT_COND_ID DESC NULLS LAST) = 1
"""

FOLDERS = ["sf0.01", "odd"]


def _pandas(spark_df) -> pd.DataFrame:
    return pd.DataFrame(spark_df.collect(), columns=spark_df.columns)


def _components(units: pd.DataFrame) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    vins = units.dropna(subset=["VIN"]).copy()
    vins["V"] = vins["VIN"].str.strip(" ").str.upper()
    vins = vins[vins["V"] != ""]
    for _, grp in vins.groupby("V"):
        crashes = grp["CRASH_ID"].unique().tolist()
        for c in crashes:
            parent.setdefault(c, c)
        for c in crashes[1:]:
            ra, rb = find(crashes[0]), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for c in group:
                out[c] = (min(group), len(group))
    return out


def test_components_with_every_hot_key_split_off(spark, data_dir):
    """Forcing the broadcast path for hot values and labels gives the same groups."""
    from crashlens.operators import graph
    from crashlens.sources.tables import read_table
    from pyspark.sql import functions as F

    base = f"{data_dir}/odd"
    units = read_table(spark, base, "units")
    vin = F.upper(F.trim(F.col("VIN")))
    pairs = units.where(F.col("VIN").isNotNull() & (vin != "")).select(vin.alias("VALUE"), "CRASH_ID")
    labels = graph.linked_components(pairs, heavy_fraction=0.001, min_heavy_rows=1)
    got = {r[0]: (r[1], r[2]) for r in graph.component_sizes(labels, min_heavy_rows=1)
           .where(F.col("GROUP_SIZE") >= 2).collect()}
    assert got == _components(pd.read_parquet(f"{base}/units.parquet"))


def test_skew_aware_join_matches_a_plain_join(spark):
    from crashlens.operators.joins import skew_aware_join

    # Made-up keys: key 1 holds most rows, so it is split off and broadcast.
    large = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 60)] + [(None, 0)],
                                  "k int, x int")
    small = spark.createDataFrame([(k, k * 10) for k in range(1, 40)], "k int, y int")
    for how in ("inner", "left"):
        plain = large.join(small, "k", how)
        split = skew_aware_join(large, small, "k", how, heavy_fraction=0.1, min_rows=1)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
