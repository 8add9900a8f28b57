"""Text-normalising queries checked against plain-Python brute force."""

from collections import Counter

import pandas as pd
import pytest
import regex

from crashlens import queries
from crashlens.plans import profiles

FOLDERS = ["sf0.01", "odd"]


def _norm(text):
    if text is None:
        return None
    return " ".join(regex.split(r"\s+", text.strip())).upper() if text.strip() else ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_charge_categories_match_brute_force(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    charges = pd.read_parquet(f"{base}/charges.parquet").drop_duplicates()
    charges["T"] = [_norm(None if pd.isna(c) else c) for c in charges["CHARGE"]]
    expected = {}
    for t, grp in charges.groupby("T", dropna=False):
        expected[None if pd.isna(t) else t] = (len(grp), grp["CRASH_ID"].nunique())
    got = {r[0]: (r[1], r[2]) for r in queries.charge_category_counts(spark, base).collect()}
    assert got == expected


def test_charge_normalisation_laws(spark):
    # Made-up charge texts for the test.
    rows = [(1, 1, "SPEEDING"), (2, 1, "  speeding "), (3, 1, "Speeding \tzone"), (4, 1, "speeding zone"),
            (5, 1, "CONDUCCIÓN"), (6, 1, "CONDUCCION"), (7, 1, "   "), (8, 1, None)]
    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, CHARGE string")
    got = {r[0]: r[1] for r in profiles.charge_category_counts(df).collect()}
    assert got == {"SPEEDING": 2, "SPEEDING ZONE": 2, "CONDUCCIÓN": 1, "CONDUCCION": 1, "": 1, None: 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_property_terms_match_brute_force(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    notes = pd.read_parquet(f"{base}/damages.parquet").drop_duplicates()
    occurrences, containing = Counter(), Counter()
    for text in notes["DAMAGED_PROPERTY"].dropna():
        terms = [t.upper() for t in regex.findall(r"\p{L}+", text)]
        occurrences.update(terms)
        containing.update(set(terms))
    got = {r[0]: (r[1], r[2]) for r in queries.property_damage_terms(spark, base).collect()}
    assert got == {t: (occurrences[t], containing[t]) for t in occurrences}


def test_property_terms_laws(spark):
    # Made-up property notes for the test.
    rows = [(1, "Fence - no damage"), (1, "FENCE; fence"), (2, "DAÑO a la cerca"), (3, "DANO 2x"), (4, None)]
    df = spark.createDataFrame(rows, "CRASH_ID long, DAMAGED_PROPERTY string")
    got = {r[0]: (r[1], r[2]) for r in profiles.property_damage_terms(df).collect()}
    assert got["FENCE"] == (3, 2)
    assert got["DAÑO"] == (1, 1) and got["DANO"] == (1, 1)
    assert "X" in got and "2" not in got
