"""The analysis report job, CSV loading and writing, and the current-state table."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens import queries
from crashlens.plans import builds
from crashlens.plans.sql import reference_sql
from crashlens.sources import sinks
from crashlens.sources.tables import ANALYSIS_TABLES, contract_schema, read_table

from compare import assert_same_rows, duckdb_rows


def _csv_copy(data_dir: str, folder: str, target: str) -> None:
    """Write the four analysis extracts as headered CSV files with shuffled column order."""
    os.makedirs(target, exist_ok=True)
    for name in ANALYSIS_TABLES:
        df = pd.read_parquet(f"{data_dir}/{folder}/{name}.parquet", dtype_backend="numpy_nullable")
        df = df[list(reversed(df.columns))]
        df.to_csv(f"{target}/{name}.csv", index=False)


def test_report_job_writes_every_analysis_and_counts_rows(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    out = f"{scratch}/out"
    report = builds.crash_report_job(spark, base, out).collect()
    assert [r["RUN_ORDER"] for r in report] == list(range(1, 11))
    for r in report:
        number, _plan = builds.ANALYSES[r["ANALYSIS"]]
        assert os.path.isdir(f"{out}/Analysis{number}")
        expected = getattr(queries, r["ANALYSIS"])(spark, base).count()
        assert r["ROW_COUNT"] == expected, r


def test_report_job_runs_a_listed_name_twice_and_rejects_unknown_names(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    with pytest.raises(ValueError):
        builds.crash_report_job(spark, base, f"{scratch}/bad", ["two_wheelers", "analysis_11"])
    assert not os.path.exists(f"{scratch}/bad")
    report = builds.crash_report_job(spark, base, f"{scratch}/twice", ["two_wheelers", "two_wheelers"]).collect()
    assert [(r[0], r[1]) for r in report] == [(1, "two_wheelers"), (2, "two_wheelers")]
    assert report[0][2] == report[1][2]


def test_report_job_replaces_the_output_of_an_earlier_run(spark, data_dir, scratch):
    out = f"{scratch}/out"
    builds.crash_report_job(spark, f"{data_dir}/sf0.01", out, ["two_wheelers"])
    report = builds.crash_report_job(spark, f"{data_dir}/sf0.001", out, ["two_wheelers"]).collect()
    written = sinks.read_csv(spark, f"{out}/Analysis2").count()
    assert report[0]["ROW_COUNT"] == written == queries.two_wheelers(spark, f"{data_dir}/sf0.001").count()


def test_empty_result_keeps_its_header(spark, scratch):
    df = spark.createDataFrame([], "CRASH_ID long, NO_OF_MALES_KILLED long")  # made up: no rows
    sinks.write_csv(df, f"{scratch}/empty")
    back = sinks.read_csv(spark, f"{scratch}/empty")
    assert back.columns == ["CRASH_ID", "NO_OF_MALES_KILLED"]
    assert back.count() == 0


def test_csv_extracts_load_by_name_and_keep_zip_text(spark, data_dir, scratch):
    csv_dir = f"{scratch}/csv"
    _csv_copy(data_dir, "odd", csv_dir)
    persons = read_table(spark, csv_dir, "primary_person", "csv")
    assert dict(persons.dtypes)["DRVR_ZIP"] == "string"
    assert dict(persons.dtypes)["CRASH_ID"] == "bigint"
    parquet = read_table(spark, f"{data_dir}/odd", "primary_person")
    cols = parquet.columns
    assert persons.select(*cols).exceptAll(parquet).count() == 0
    report = {r[0]: (r[1], r[2]) for r in builds.load_crash_tables(spark, csv_dir, f"{scratch}/clean", "csv").collect()}
    for name in ANALYSIS_TABLES:
        raw = read_table(spark, f"{data_dir}/odd", name)
        assert report[name] == (raw.count(), raw.dropDuplicates().count())


def test_missing_extract_fails_the_load(spark, scratch):
    with pytest.raises(Exception):
        builds.load_crash_tables(spark, f"{scratch}/nothing-here", f"{scratch}/clean")


def test_current_state_merge_is_idempotent_and_split_independent(spark, data_dir, scratch):
    crashes = read_table(spark, f"{data_dir}/odd", "crashes")
    once = builds.CrashStateTable(spark, f"{scratch}/once")
    once.merge(crashes)
    split = builds.CrashStateTable(spark, f"{scratch}/split")
    halves = crashes.randomSplit([0.5, 0.5], seed=3)
    split.merge(halves[1])
    split.merge(halves[0])
    split.merge(halves[1])
    a, b = once.current(), split.current()
    assert a.count() == b.count() == crashes.select("CRASH_ID").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_validation_splits_every_row(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    out = f"{scratch}/checked"
    summary = builds.validate_crash_extracts(spark, base, out).collect()
    assert summary
    for name in ("units", "primary_person", "charges"):
        total = read_table(spark, base, name).count()
        good = builds.validated_rows(spark, out, name)
        bad = builds.quarantined_rows(spark, out, name)
        assert good.count() + bad.count() == total
        assert bad.where(F.size("RULES") == 0).count() == 0


def test_report_job_from_csv_extracts_matches_parquet(spark, data_dir, scratch):
    csv_dir = f"{scratch}/csv"
    _csv_copy(data_dir, "odd", csv_dir)
    from_csv = builds.crash_report_job(spark, csv_dir, f"{scratch}/a", fmt="csv").collect()
    from_parquet = builds.crash_report_job(spark, f"{data_dir}/odd", f"{scratch}/b").collect()
    assert [tuple(r) for r in from_csv] == [tuple(r) for r in from_parquet]
    for number in range(1, 11):
        a = sinks.read_csv(spark, f"{scratch}/a/Analysis{number}")
        b = sinks.read_csv(spark, f"{scratch}/b/Analysis{number}")
        if number in (5, 8, 10):
            # Top-k answers: equal content, order by the measure then the key.
            assert a.collect() == b.collect()
        else:
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_state_merges_rewrite_only_touched_buckets(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    crashes = read_table(spark, base, "crashes")
    cut = crashes.approxQuantile("CRASH_ID", [0.5], 0.0)[0]
    table = builds.CrashStateTable(spark, f"{scratch}/state", bucket_width=1000)
    table.merge(crashes.where(F.col("CRASH_ID") <= cut))
    table.merge(crashes.where(F.col("CRASH_ID") > cut))
    table.merge(crashes.where(F.col("CRASH_ID") <= cut))
    versions = spark.read.parquet(f"{scratch}/state/_versions")
    assert versions.where(F.col("VERSION") == 2).count() < versions.select("BUCKET").distinct().count()
    _, expected = duckdb_rows(base, reference_sql("merge_crash_reports"))
    assert_same_rows(table.current().collect(), expected)


def test_inferred_csv_keeps_zip_codes_as_text(spark, scratch):
    folder = f"{scratch}/infer"
    os.makedirs(f"{folder}")
    # Made-up person rows whose ZIP codes are all digits, one with leading zeros.
    given = ["DRVR_ZIP", "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_AGE", "PRSN_GNDR_ID"]
    rest = [f.name for f in contract_schema("primary_person").fields if f.name not in given]
    with open(f"{folder}/primary_person.csv", "w") as fh:
        fh.write(",".join(given + rest) + "\n")
        for row in ("07501,10000001,1,1,34,MALE", "00000,10000002,1,1,,NA", "75012,10000003,2,1,51,"):
            fh.write(row + "," * len(rest) + "\n")
    df = read_table(spark, folder, "primary_person", fmt="csv", infer_schema=True)
    assert dict(df.dtypes)["DRVR_ZIP"] == "string" and dict(df.dtypes)["PRSN_AGE"] == "int"
    rows = {r["CRASH_ID"]: r for r in df.collect()}
    assert rows[10000001]["DRVR_ZIP"] == "07501" and rows[10000002]["DRVR_ZIP"] == "00000"
    assert rows[10000002]["PRSN_GNDR_ID"] == "NA" and rows[10000003]["PRSN_GNDR_ID"] is None


def test_command_line_runs_the_listed_analyses(spark, data_dir, scratch, capsys):
    from crashlens.__main__ import main

    main(["--input", f"{data_dir}/sf0.001", "--output", f"{scratch}/cli", "--analyses", "two_wheelers,speeding_makes"])
    printed = capsys.readouterr().out
    assert "two_wheelers" in printed and "speeding_makes" in printed
    assert os.path.isdir(f"{scratch}/cli/Analysis2") and os.path.isdir(f"{scratch}/cli/Analysis10")
    with pytest.raises(ValueError):
        main(["--input", f"{data_dir}/sf0.001", "--output", f"{scratch}/cli2", "--analyses", "analysis_2"])


def test_history_is_the_same_for_batches_in_any_order(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    crashes = read_table(spark, base, "crashes")
    table = builds.CrashHistoryTable(spark, f"{scratch}/history")
    # Rows with every hash of time go into each batch, so reports of one crash arrive out of order.
    batches = [crashes.where(F.pmod(F.xxhash64("RPT_TS"), F.lit(3)) == n) for n in (2, 0, 2, 1)]
    for batch in batches:
        table.merge(batch)
    _, expected = duckdb_rows(base, reference_sql("crash_report_history"))
    assert_same_rows(table.current().collect(), expected)
    now = table.current().where("VALID_TO IS NULL").drop("VERSION_NBR", "VALID_TO")
    _, current = duckdb_rows(base, reference_sql("merge_crash_reports"))
    assert_same_rows(now.collect(), current)
    past = "2020-06-01 00:00:00"
    known = builds.reports.current_reports(crashes.where(F.col("RPT_TS") <= F.lit(past).cast("timestamp_ntz")))
    assert table.as_of(past).exceptAll(known).count() == 0 and table.as_of(past).count() == known.count()


def test_disputed_copies_go_to_review(spark, data_dir, scratch):
    persons = read_table(spark, f"{data_dir}/odd", "primary_person")
    master = builds.person_master_build(persons, scratch)
    disputed = master.where(F.size("CONFLICTS") > 0)
    review = spark.read.parquet(f"{scratch}/review")
    assert review.count() == disputed.agg(F.sum("COPIES")).first()[0] > 0
    assert review.drop("CONFLICTS").exceptAll(persons.distinct()).count() == 0
