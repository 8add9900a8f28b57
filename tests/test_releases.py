"""Packages for counties, records that identify nobody, and estimates for untested drivers."""

from collections import Counter

from pyspark.sql import functions as F

from crashlens import queries
from crashlens.plans import releases
from crashlens.plans.profiles import person_master
from crashlens.sources import sinks
from crashlens.sources.tables import TABLE_NAMES, CrashTables, dedup


def test_packages_read_back_as_they_were(spark, data_dir, scratch):
    t = CrashTables(spark, f"{data_dir}/odd")
    # Made-up notes with everything that CSV could lose.
    notes = [None, "", " a ", '"', 'a "b", c', "a\nb", "\\", '\\"', "a\r\nb", ",", "#x", "NULL"]
    damages = spark.createDataFrame([(n, note) for n, note in enumerate(notes)], t.raw("damages").schema)
    t = CrashTables.from_frames(spark, {name: t.raw(name) for name in TABLE_NAMES} | {"damages": damages})
    folder = releases.export_county_packages(t, scratch)
    for name in TABLE_NAMES:
        rows, given = releases.packaged_rows(t, folder, name).drop("PACKAGE_CNTY_ID"), dedup(t.raw(name))
        assert rows.exceptAll(given).count() == 0 and given.exceptAll(rows).count() == 0, name


def test_csv_results_tell_null_from_empty_text(spark, scratch):
    given = [(1, None, "x"), (2, "", " y "), (3, "NULL", "")]
    sinks.write_csv(spark.createDataFrame(given, "n int, a string, b string"), f"{scratch}/out")
    assert sorted(tuple(r) for r in sinks.read_csv(spark, f"{scratch}/out", "n int, a string, b string").collect()) == given


def test_a_new_export_replaces_the_old_one(spark, data_dir, scratch):
    t = CrashTables(spark, f"{data_dir}/sf0.001")
    first = releases.county_package_export(t, scratch)
    county = first.where("CNTY_ID IS NOT NULL").first()["CNTY_ID"]
    gone = t.raw("crashes").where(F.col("CNTY_ID") == county).select("CRASH_ID")
    fewer = {name: t.raw(name).join(gone, "CRASH_ID", "left_anti") for name in TABLE_NAMES}
    second = releases.county_package_export(CrashTables.from_frames(spark, fewer), scratch)
    assert first.where(F.col("CNTY_ID") == county).count() > 0 and second.where(F.col("CNTY_ID") == county).count() == 0


def test_released_persons_are_those_of_the_rule_taken_literally(spark, data_dir):
    persons = CrashTables(spark, f"{data_dir}/sf0.01").raw("primary_person")
    left = [tuple(r) for r in person_master(persons).select(*releases.DESCRIPTION, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID").collect()]
    levels = [lambda z, a: (z, a), lambda z, a: (z and z[:3], a if a is None else a // 10 * 10),
              lambda z, a: (None, a if a is None else a // 10 * 10), lambda z, a: (None, None)]
    expected = Counter()
    for number, coarser in enumerate(levels, 1):
        sizes = Counter((*coarser(z, a), *who) for z, a, *who, _, _ in left)
        held = []
        for z, a, gender, ethnicity, *rest in left:
            shown = (*coarser(z, a), gender, ethnicity)
            if sizes[shown[:4]] >= 10:
                expected[(number, *shown, *rest)] += 1
            else:
                held.append((z, a, gender, ethnicity, *rest))
        left = held
    got = queries.public_person_release(spark, f"{data_dir}/sf0.01")
    assert Counter(tuple(r) for r in got.collect()) == expected and len({row[0] for row in expected}) == 4


def test_package_files_are_compressed(spark, data_dir, scratch):
    t = CrashTables(spark, f"{data_dir}/sf0.001")
    folder = releases.export_county_packages(t, scratch)
    files = releases.packaged_rows(t, folder, "charges").inputFiles()
    assert files and all(name.endswith(".csv.gz") for name in files)
