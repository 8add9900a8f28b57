"""Recurring circumstances, crashes that follow others, forecasts and case files."""

from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from crashlens import queries
from crashlens.models.forecast import county_crash_forecast
from crashlens.operators.proximity import followers
from crashlens.operators.reports import current_reports
from crashlens.plans import profiles
from crashlens.plans.patterns import crash_circumstance_patterns, crash_circumstances
from crashlens.sources.tables import CrashTables, dedup


@pytest.mark.parametrize("folder, share", [("odd", 0.03), ("sf0.001", 0.05)])
def test_circumstance_patterns_are_those_of_brute_force(spark, data_dir, folder, share):
    t = CrashTables(spark, f"{data_dir}/{folder}")
    reports = {r["CRASH_ID"]: r for r in current_reports(t.raw("crashes")).collect()}
    items = {crash: {f"{name}={r[column]}" for name, column in (
        ("WEATHER", "WTHR_COND_ID"), ("LIGHT", "LIGHT_COND_ID"), ("SPEED_LIMIT", "CRASH_SPEED_LIMIT"))
        if r[column] not in (None, "NA", "UNKNOWN", -1)} for crash, r in reports.items()}
    for r in t.raw("units").collect():
        if r["CRASH_ID"] in items:
            items[r["CRASH_ID"]] |= {f"{name}={r[column]}" for name, column in (
                ("BODY", "VEH_BODY_STYL_ID"), ("FACTOR", "CONTRIB_FACTR_1_ID"), ("FACTOR", "CONTRIB_FACTR_2_ID"))
                if r[column] not in (None, "NA", "UNKNOWN")}
    killed = {r["CRASH_ID"] for r in t.raw("primary_person").where("DEATH_CNT = 1").collect()} & set(items)
    often = {item for item, n in Counter(x for found in items.values() for x in found).items() if n / len(items) >= share}
    counts, fatal = Counter(), Counter()
    for crash, found in items.items():
        kept = sorted(found & often)
        for size in range(1, len(kept) + 1):
            for part in combinations(kept, size):
                counts[part] += 1
                fatal[part] += crash in killed
    expected = {part: (n, fatal[part], fatal[part] / n / (len(killed) / len(items))) for part, n in counts.items() if n / len(items) >= share}
    got = crash_circumstance_patterns(t.raw("crashes"), t.raw("units"), t.raw("primary_person"), share).collect()
    assert len(got) == len(expected) and max(map(len, expected)) > 2
    for items_, n, n_fatal, lift in got:
        assert (n, n_fatal, pytest.approx(lift)) == expected[tuple(items_)]


def test_patterns_without_crashes_or_deaths(spark, data_dir):
    t = CrashTables(spark, f"{data_dir}/sf0.001")
    none = crash_circumstance_patterns(t.raw("crashes"), t.raw("units"), t.raw("primary_person").limit(0), 0.2)
    assert none.count() > 0 and none.where("LIFT IS NOT NULL OR FATAL_CRASHES > 0").count() == 0
    assert crash_circumstance_patterns(t.raw("crashes").limit(0), t.raw("units"), t.raw("primary_person")).count() == 0
    baskets = crash_circumstances(t.raw("crashes"), t.raw("units"), t.raw("primary_person"))
    assert baskets.agg(F.sum("crashes")).first()[0] == t.raw("crashes").select("CRASH_ID").distinct().count()


def test_followers_cross_every_border(spark):
    """Made-up events around the date line, a pole and slot borders, against all pairs."""
    places = [(89.99, 10.0), (89.99, -170.0), (0.0, 179.99), (0.0, -179.99), (30.0, -95.0), (30.02, -95.03), (30.2, -95.0)]
    rows = [(n * 100 + k, at, lat, lon) for n, (lat, lon) in enumerate(places) for k, at in enumerate((0, 999, 1000, 1999, 2000, 2001, 5000))]
    events = spark.createDataFrame(rows, "id long, at long, lat double, lon double")
    got = {(r[0], r[1]) for r in followers(events, "id", "at", "lat", "lon", 1000, 5.0).collect()}
    expected = duckdb.sql("""
        WITH e AS (SELECT column0 AS id, column1 AS at, radians(column2) AS lat, radians(column3) AS lon FROM (VALUES %s) AS v(column0, column1, column2, column3))
        SELECT a.id, b.id FROM e a JOIN e b ON b.at > a.at AND b.at <= a.at + 1000
        WHERE acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))) * 6371 <= 5""" % ", ".join(map(str, rows))).fetchall()
    assert got == set(expected) and any(a // 100 != b // 100 for a, b in got)


def test_forecast_beats_last_years_counts(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    crashes = CrashTables(spark, base).raw("crashes")
    found = {(r[0], r[1]): r[2] for r in county_crash_forecast(crashes, 2023).collect()}
    assert min(found.values()) >= 0 and len({m for _, m in found}) == 12

    def counts(rows, year):
        dated = current_reports(rows).where(F.year("CRASH_TS") == year)
        return {(r[0], r[1]): r[2] for r in dated.groupBy("CNTY_ID", F.month("CRASH_TS")).count().collect()}

    actual = counts(crashes, 2023)
    last_year = counts(crashes.where("RPT_TS < timestamp_ntz'2023-01-01'"), 2022)
    error = sum((n - actual.get(key, 0)) ** 2 for key, n in found.items())
    assert error <= 0.75 * sum((last_year.get(key, 0) - actual.get(key, 0)) ** 2 for key in found)
    # Later reports change nothing.
    known = crashes.where("RPT_TS < timestamp_ntz'2023-01-01'")
    assert {(r[0], r[1]): r[2] for r in county_crash_forecast(known, 2023).collect()} == found


def test_case_files_unfold_to_their_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    tables, files = CrashTables(spark, base), queries.crash_case_file_build(spark, base)
    for part, table in profiles.CASE_PARTS.items():
        rows = files.select("CRASH_ID", F.explode(part).alias("row")).select("CRASH_ID", "row.*")
        given = dedup(tables.raw(table))
        assert rows.columns == given.columns
        assert rows.exceptAll(given).count() == 0 and given.exceptAll(rows).count() == 0
        assert files.where(F.col(part).isNull() | (F.sort_array(part) != F.col(part))).count() == 0
    current = current_reports(tables.raw("crashes"))
    reports = files.where("REPORT IS NOT NULL").select("CRASH_ID", "REPORT.*")
    assert reports.columns == current.columns and reports.exceptAll(current).count() == 0 and reports.count() == current.count()
    assert files.where("REPORT IS NULL").count() > 0 and files.select("CRASH_ID").distinct().count() == files.count()
