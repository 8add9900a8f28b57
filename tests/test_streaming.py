"""Streaming jobs resume after a stop without losing or repeating rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crashlens.plans.sql import reference_sql
from crashlens.sources import merged_table
from crashlens.sources.merged_table import MergedTable
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs

from compare import assert_same_rows, duckdb_rows


def _land(source: str, table: str, landing: str, parts: range, n_parts: int, order: str | None = None):
    """Write slices ``parts`` of ``table`` (in ``order``) as files of the landing folder."""
    data = pq.read_table(f"{source}/{table}.parquet")
    if order:
        data = data.sort_by(order)
    folder = f"{landing}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-data.num_rows // n_parts)
    for i in parts:
        pq.write_table(data.slice(i * size, size), f"{folder}/part-{i:04d}.parquet")


# Job, the table it streams, and the order in which its rows arrive.
MERGING_JOBS = {
    "stream_current_crash_state": ("crashes", lambda spark, land, out: jobs.run_current_crash_state(spark, land, out, 1)),
    "stream_crash_counts_by_county_day": (
        "crashes", lambda spark, land, out: jobs.run_crash_counts_by_county_day(spark, land, out, 1)),
    "stream_fatal_crash_alerts": (
        "primary_person", lambda spark, land, out: jobs.run_fatal_crash_alerts(spark, land, out, 1)[1]),
    "stream_running_deaths_by_county": ("primary_person", lambda spark, land, out: jobs.run_running_deaths_by_county(
        spark, land, read_table(spark, f"{land}/..", "crashes"), out, 1)),
}


def test_ingest_and_person_dedup_resume_without_repeats(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    landing = f"{scratch}/land"
    _land(source, "crashes", landing, range(0, 1), 3)
    _land(source, "primary_person", landing, range(0, 1), 3)
    jobs.run_ingest_crash_reports(spark, landing, f"{scratch}/ingest")
    jobs.run_dedup_persons(spark, landing, f"{scratch}/persons")
    _land(source, "crashes", landing, range(1, 3), 3)
    _land(source, "primary_person", landing, range(1, 3), 3)
    # Running again with nothing new must not repeat anything either.
    for _ in range(2):
        crashes = jobs.run_ingest_crash_reports(spark, landing, f"{scratch}/ingest")
        persons = jobs.run_dedup_persons(spark, landing, f"{scratch}/persons")
    _, expected = duckdb_rows(source, reference_sql("stream_ingest_crash_reports"))
    assert_same_rows(crashes.collect(), expected)
    _, expected = duckdb_rows(source, reference_sql("stream_dedup_persons"))
    assert_same_rows(persons.collect(), expected)


def test_fatal_alerts_fire_once_per_crash_across_restarts(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    landing, out = f"{scratch}/land", f"{scratch}/out"
    for part in range(3):
        _land(source, "primary_person", landing, range(part, part + 1), 3)
        alerts, killed = jobs.run_fatal_crash_alerts(spark, landing, out)
    ids = [r[0] for r in alerts.collect()]
    assert len(ids) == len(set(ids))
    _, expected = duckdb_rows(source, reference_sql("stream_fatal_crash_alerts"))
    assert sorted(ids) == sorted(r[0] for r in expected)
    assert_same_rows(killed.collect(), expected)


def test_watermarked_hours_are_closed_once_and_never_overcount(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    landing = f"{scratch}/land"
    _land(source, "crashes", landing, range(0, 6), 6, "RPT_TS")
    hours = jobs.run_hourly_counts_watermarked(spark, landing, f"{scratch}/out", "2 days", 1).collect()
    keys = [(r[0], r[1]) for r in hours]
    assert len(keys) == len(set(keys))
    _, exact = duckdb_rows(source, """
        SELECT CNTY_ID, date_trunc('hour', CRASH_TS), count(DISTINCT CRASH_ID) FROM crashes
        WHERE CRASH_TS IS NOT NULL GROUP BY 1, 2""")
    truth = {(c, h): n for c, h, n in exact}
    assert hours
    for county, start, _end, n in hours:
        assert 1 <= n <= truth[(county, start.replace(tzinfo=None))]


def test_late_report_monitor_closed_weeks_are_exact(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    landing = f"{scratch}/land"
    _land(source, "crashes", landing, range(0, 4), 4, "RPT_TS")
    weeks = jobs.run_late_report_monitor(spark, landing, f"{scratch}/out", 1).collect()
    _, exact = duckdb_rows(source, """
        WITH d AS (SELECT DISTINCT * FROM crashes)
        SELECT CNTY_ID, time_bucket(INTERVAL 7 DAY, RPT_TS, TIMESTAMP '1970-01-05') AS w, count(*),
               count(*) FILTER (WHERE epoch_us(RPT_TS) - epoch_us(CRASH_TS) > 720 * 3600000000)
        FROM d GROUP BY 1, 2""")
    truth = {(c, w): (n, late) for c, w, n, late in exact}
    assert len(weeks) > len(truth) / 2
    for county, start, _end, n, late, share in weeks:
        assert (n, late) == truth[(county, start.replace(tzinfo=None))]
        assert abs(share - late / n) < 1e-12


def test_many_rows_of_one_bucket_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(merged_table, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)  # as in micro-batches
    table = merged_table.MergedTable(session, scratch, F.lit(1), lambda rows: rows)
    table.merge(session.range(1000))
    assert len(table.current().inputFiles()) > 1 and table.current().select("id").distinct().count() == 1000
