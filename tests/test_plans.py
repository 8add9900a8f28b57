"""Plans stay inside the JVM, avoid all-pairs joins, and are built without running jobs."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import profiles as R
from crashlens.plans import timeseries as T
from crashlens.plans.builds import flag_rule_breaks
from crashlens.sources.tables import CrashTables

PLANS = {
    "multi_male_fatality_crashes": lambda t: A.multi_male_fatality_crashes(t.persons),
    "two_wheelers": lambda t: A.two_wheelers(t.units),
    "fatal_no_airbag_makes": lambda t: A.fatal_no_airbag_makes(t.persons, t.units),
    "licensed_hit_and_run": lambda t: A.licensed_hit_and_run(t.persons, t.units),
    "top_state_male_crashes": lambda t: A.top_state_male_crashes(t.persons, t.units),
    "casualty_makes_rank_band": lambda t: A.casualty_makes_rank_band(t.persons, t.units),
    "top_ethnicity_per_body_style": lambda t: A.top_ethnicity_per_body_style(t.persons, t.units),
    "alcohol_crash_zips": lambda t: A.alcohol_crash_zips(t.persons, t.units),
    "insured_heavy_damage_crashes": lambda t: A.insured_heavy_damage_crashes(t.units, t.damages),
    "speeding_makes": lambda t: A.speeding_makes(t.units, t.charges, t.persons),
    "speeding_makes_by_offence_states": lambda t: A.speeding_makes_by_offence_states(t.units, t.charges, t.persons),
    "crash_facts": lambda t: R.crash_facts(t.raw("crashes"), t.units, t.persons, t.charges),
    "property_damage_terms": lambda t: R.property_damage_terms(t.damages),
    "charge_category_counts": lambda t: R.charge_category_counts(t.charges),
    "crashes_by_county_month": lambda t: T.crashes_by_county_month(t.raw("crashes"), t.persons),
    "rolling_30day_deaths_by_county": lambda t: T.rolling_30day_deaths_by_county(t.raw("crashes"), t.persons),
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_all_pairs_join_or_python(spark, data_dir, name):
    tables = CrashTables(spark, f"{data_dir}/sf0.01")
    for table in ("crashes", "units", "primary_person", "charges", "damages"):
        tables.clean(table)  # opening a Parquet file reads its footer; that is not the plan
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = PLANS[name](tables)
    assert set(tracker.getJobIdsForGroup(None)) == before, "building the plan ran a Spark job"
    text = _plan_text(df)
    for word in FORBIDDEN:
        assert word not in text, (name, word)


def test_filters_reach_the_scan(spark, data_dir):
    tables = CrashTables(spark, f"{data_dir}/sf0.01")
    text = _plan_text(A.fatal_no_airbag_makes(tables.raw("primary_person"), tables.raw("units")))
    assert "StringContains(PRSN_TYPE_ID,DRIVER)" in text
    assert "EqualTo(DEATH_CNT,1)" in text
    assert "ReadSchema: struct<CRASH_ID:bigint,UNIT_NBR:int,VIN:string,VEH_MAKE_ID:string,VEH_BODY_STYL_ID:string>" in text


def test_repartitioned_input_changes_no_answer(spark, data_dir):
    tables = CrashTables(spark, f"{data_dir}/sf0.01")
    shuffled = CrashTables.from_frames(spark, {
        name: tables.raw(name).repartition(13) for name in ("primary_person", "units", "charges")})
    for plan in ("speeding_makes", "casualty_makes_rank_band", "top_ethnicity_per_body_style"):
        a, b = PLANS[plan](tables), PLANS[plan](shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def small_tables(spark):
    """(persons, units, charges) of a few rows, which Spark would broadcast by their size."""
    ids = spark.range(9).selectExpr("id AS CRASH_ID", "1 AS UNIT_NBR", "cast(id AS string) AS text")
    return (ids.selectExpr("CRASH_ID", "UNIT_NBR", "concat('DRIVER', text) AS PRSN_TYPE_ID", "'CLASS C' AS DRVR_LIC_CLS_ID",
                           "'DRIVER LICENSE' AS DRVR_LIC_TYPE_ID"),
            ids.selectExpr("CRASH_ID", "UNIT_NBR", "'Y' AS VEH_HNR_FL", "text AS VIN", "text AS VEH_MAKE_ID",
                           "'TX' AS VEH_LIC_STATE_ID", "'RED' AS VEH_COLOR_ID"),
            ids.selectExpr("CRASH_ID", "UNIT_NBR", "concat('SPEEDING', text) AS CHARGE"))


CRASH_KEY_BROADCAST = "HashedRelationBroadcastMode(List(input[0, bigint"


def test_drivers_are_never_broadcast(small_tables):
    persons, units, _ = small_tables
    result = A.licensed_hit_and_run(persons, units)
    assert CRASH_KEY_BROADCAST not in _plan_text(result) and result.first()[0] == 9


def test_speeding_units_are_never_broadcast(small_tables):
    persons, units, charges = small_tables
    result = A.speeding_makes_by_offence_states(units, charges, persons)
    assert CRASH_KEY_BROADCAST not in _plan_text(result) and result.count() == 5


def test_known_keys_are_never_broadcast(small_tables):
    persons, units, _ = small_tables
    known = units.select("CRASH_ID", "UNIT_NBR", F.lit(True).alias("_known"))
    flagged = flag_rule_breaks("endorsements", persons.select("CRASH_ID", "UNIT_NBR"), known.drop("UNIT_NBR"), known)
    assert CRASH_KEY_BROADCAST not in _plan_text(flagged) and flagged.where("size(RULES) = 0").count() == 9
