"""Hand-made rows for the corner cases of the ten analyses.

Every crash, unit, person, charge and note row in this module is made up for the tests.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crashlens import queries
from crashlens.plans import analyses as A
from crashlens.sources.tables import contract_schema, dedup


def table(spark, name, rows):
    """A DataFrame of ``name``'s contract schema; unspecified columns are null."""
    schema = contract_schema(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def person(crash, unit, nbr=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": nbr, **kw}


def unit(crash, nbr, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": nbr, **kw}


def test_dedup_keeps_rows_that_differ_anywhere(spark):
    rows = [person(1, 1, PRSN_AGE=30), person(1, 1, PRSN_AGE=30), person(1, 1, PRSN_AGE=31)]
    assert dedup(table(spark, "primary_person", rows)).count() == 2


def test_males_killed_counts_rows_not_death_counts(spark):
    rows = [person(1, 1, n, PRSN_GNDR_ID="MALE", DEATH_CNT=1) for n in (1, 2)]
    rows += [person(2, 1, n, PRSN_GNDR_ID="MALE", DEATH_CNT=1) for n in (1, 2, 3)]
    rows += [person(1, 1, 9, PRSN_GNDR_ID="MALE", DEATH_CNT=2)]
    got = A.multi_male_fatality_crashes(table(spark, "primary_person", rows)).collect()
    assert [tuple(r) for r in got] == [(2, 3)]
    assert A.multi_male_fatality_crash_count(table(spark, "primary_person", rows)).first()[0] == 1


def test_two_wheelers_keep_repeats_and_count_distinct(spark):
    rows = [unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN="V1"),
            unit(2, 1, VEH_BODY_STYL_ID="POLICE MOTORCYCLE", VIN="V1"),
            unit(3, 1, VEH_BODY_STYL_ID="MOTORCYCLE")]
    units = table(spark, "units", rows)
    assert sorted(r[0] for r in A.two_wheelers(units).collect()) == ["V1", "V1"]
    assert A.two_wheeler_count(units).first()[0] == 1


def test_airbag_makes_use_the_persons_death_and_car_text(spark):
    persons = [person(1, 1, PRSN_TYPE_ID="DRIVER", PRSN_AIRBAG_ID="NOT DEPLOYED", DEATH_CNT=0),
               person(2, 1, PRSN_TYPE_ID="DRIVER", PRSN_AIRBAG_ID="NOT DEPLOYED", DEATH_CNT=1),
               person(3, 1, PRSN_TYPE_ID="DRIVER", PRSN_AIRBAG_ID="NOT DEPLOYED", DEATH_CNT=1),
               person(4, 1, PRSN_TYPE_ID="DRIVER", PRSN_AIRBAG_ID="NOT DEPLOYED", DEATH_CNT=1)]
    units = [unit(1, 1, VEH_BODY_STYL_ID="PASSENGER CAR, 4-DOOR", VEH_MAKE_ID="A", VIN="X1", DEATH_CNT=1),
             unit(2, 1, VEH_BODY_STYL_ID="VAN", VEH_MAKE_ID="B", VIN="X2"),
             unit(3, 1, VEH_BODY_STYL_ID="PASSENGER CAR, 2-DOOR", VEH_MAKE_ID="C"),
             unit(4, 1, VEH_BODY_STYL_ID="POLICE CAR/TRUCK", VEH_MAKE_ID="D", VIN="X4")]
    got = [tuple(r) for r in A.fatal_no_airbag_makes(table(spark, "primary_person", persons),
                                                      table(spark, "units", units)).collect()]
    assert got == [("D", 1), ("C", 0)]


def test_licensed_hit_and_run_is_one_zero_row_without_match(spark):
    persons = table(spark, "primary_person", [person(1, 1, PRSN_TYPE_ID="DRIVER", DRVR_LIC_CLS_ID="UNLICENSED")])
    units = table(spark, "units", [unit(1, 1, VEH_HNR_FL="Y", VIN="V")])
    assert [tuple(r) for r in A.licensed_hit_and_run(persons, units).collect()] == [(0,)]


def test_male_crash_counts_once_per_state(spark):
    persons = table(spark, "primary_person", [person(1, 1, 1, PRSN_GNDR_ID="MALE"),
                                              person(1, 2, 1, PRSN_GNDR_ID="FEMALE")])
    units = table(spark, "units", [unit(1, 1, VEH_LIC_STATE_ID="TX"), unit(1, 2, VEH_LIC_STATE_ID="OK")])
    got = sorted(tuple(r) for r in A.state_male_crash_counts(persons, units).collect())
    assert got == [("OK", 1), ("TX", 1)]
    assert A.female_free_state_crashes(persons, units).count() == 0


def test_rank_band_keeps_ties(spark):
    counts = {"M9a": 9, "M9b": 9, "M8": 8, "M7a": 7, "M7b": 7, "M6": 6, "M5": 5, "M4": 4}
    persons, units = [], []
    crash = 0
    for make, n in counts.items():
        crash += 1
        units.append(unit(crash, 1, VEH_MAKE_ID=make))
        persons += [person(crash, 1, i, PRSN_INJRY_SEV_ID="POSSIBLE INJURY") for i in range(n)]
    got = sorted(r[0] for r in A.casualty_makes_rank_band(
        table(spark, "primary_person", persons), table(spark, "units", units)).collect())
    assert got == ["M5", "M6", "M7a", "M7b"]


def test_top_ethnicity_ties_and_units_without_persons(spark):
    persons = [person(1, 1, 1, PRSN_ETHNICITY_ID="WHITE"), person(1, 1, 2, PRSN_ETHNICITY_ID="BLACK"),
               person(9, 1, 1, PRSN_ETHNICITY_ID="ASIAN")]
    units = [unit(1, 1, VEH_BODY_STYL_ID="VAN"), unit(2, 1, VEH_BODY_STYL_ID="BUS"),
             unit(3, 1, VEH_BODY_STYL_ID="NA")]
    got = sorted(tuple(r) for r in A.top_ethnicity_per_body_style(
        table(spark, "primary_person", persons), table(spark, "units", units)).collect())
    assert got == [("BUS", None), ("VAN", "BLACK"), ("VAN", "WHITE")]


def test_alcohol_zips_match_case_and_car_styles(spark):
    persons = [person(1, 1, PRSN_ALC_RSLT_ID="POSITIVE", DRVR_ZIP="75001"),
               person(2, 1, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="75002"),
               person(3, 1, PRSN_TYPE_ID="PASSENGER/OCCUPANT", PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="75003")]
    units = [unit(1, 1, VEH_BODY_STYL_ID="VAN"), unit(2, 1, VEH_BODY_STYL_ID="PICKUP"),
             unit(3, 1, VEH_BODY_STYL_ID="PASSENGER CAR, 4-DOOR")]
    got = [tuple(r) for r in A.alcohol_crash_zips(table(spark, "primary_person", persons),
                                                   table(spark, "units", units)).collect()]
    assert got == [("75003", 1)]


def test_heavy_damage_needs_a_no_damage_note(spark):
    car = dict(VEH_BODY_STYL_ID="PICKUP", FIN_RESP_TYPE_ID="INSURANCE POLICY")
    units = [unit(1, 1, VEH_DMAG_SCL_1_ID="DAMAGED 6", **car),
             unit(2, 1, VEH_DMAG_SCL_1_ID="DAMAGED 6", **car),
             unit(3, 1, VEH_DMAG_SCL_1_ID="DAMAGED 7 HIGHEST", VEH_BODY_STYL_ID="VAN"),
             unit(4, 1, VEH_DMAG_SCL_2_ID="DAMAGED 5", **car)]
    notes = [{"CRASH_ID": 2, "DAMAGED_PROPERTY": "FENCE"}, {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NO DAMAGE"},
             {"CRASH_ID": 3, "DAMAGED_PROPERTY": "NO DAMAGE"}, {"CRASH_ID": 4, "DAMAGED_PROPERTY": "FENCE - NO DAMAGE"}]
    u, d = table(spark, "units", units), table(spark, "damages", notes)
    assert sorted(r[0] for r in A.insured_heavy_damage_crashes(u, d).collect()) == [2, 4]
    assert sorted(r[0] for r in A.no_property_damage_heavy_crashes(u, d).collect()) == [1, 4]


def test_speeding_counts_fan_out_and_null_colours_never_match(spark):
    units = [unit(1, 1, VEH_MAKE_ID="A", VEH_LIC_STATE_ID="TX", VEH_COLOR_ID="RED"),
             unit(2, 1, VEH_MAKE_ID="B", VEH_LIC_STATE_ID="TX"),
             unit(3, 1, VEH_MAKE_ID="B", VEH_LIC_STATE_ID="TX")]
    charges = [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": n, "CHARGE": "SPEEDING"} for n in (1, 2)]
    charges += [{"CRASH_ID": c, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "UNSAFE SPEED"} for c in (2, 3)]
    persons = [person(c, 1, n, DRVR_LIC_TYPE_ID="DRIVER LICENSE") for c in (1, 2, 3) for n in (1, 2)]
    got = [tuple(r) for r in A.speeding_makes(table(spark, "units", units), table(spark, "charges", charges),
                                              table(spark, "primary_person", persons)).collect()]
    assert got == [("A", 4)]


@pytest.mark.parametrize("name", ["speeding_makes", "casualty_counts_by_make", "two_wheelers",
                                  "top_ethnicity_per_body_style", "crash_fact_build", "vehicle_age_fatality"])
def test_duplicated_input_rows_change_nothing(spark, data_dir, scratch, name):
    doubled = f"{scratch}/doubled"
    os.makedirs(doubled)
    for t in ("crashes", "units", "primary_person", "charges", "damages"):
        data = pq.read_table(f"{data_dir}/sf0.001/{t}.parquet")
        pq.write_table(pa.concat_tables([data.slice(data.num_rows // 2), data, data.slice(0, 7)]),
                       f"{doubled}/{t}.parquet")
    fn = getattr(queries, name)
    a = fn(spark, f"{data_dir}/sf0.001")
    b = fn(spark, doubled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_drug_share_is_null_when_nobody_was_tested(spark):
    from crashlens.plans.profiles import drug_positive_driver_share_by_age_band

    rows = [person(1, 1, 1, PRSN_TYPE_ID="DRIVER", PRSN_AGE=30, PRSN_DRG_RSLT_ID="NA"),
            person(2, 1, 1, PRSN_TYPE_ID="DRIVER", PRSN_AGE=30, PRSN_DRG_RSLT_ID="Positive"),
            person(3, 1, 1, PRSN_TYPE_ID="DRIVER", PRSN_AGE=80, PRSN_DRG_RSLT_ID="Unknown")]
    got = {r[0]: tuple(r[1:]) for r in drug_positive_driver_share_by_age_band(
        table(spark, "primary_person", rows)).collect()}
    assert got == {"25-34": (2, 1, 1, 1.0), "75+": (1, 0, 0, None)}


def test_correction_audit_without_re_reports(spark):
    from crashlens.plans.profiles import report_correction_fields

    rows = [{"CRASH_ID": 1, "RPT_TS": None, "CNTY_ID": 4}]
    df = table(spark, "crashes", rows).fillna({"CNTY_ID": 4})
    got = report_correction_fields(df).collect()
    assert len(got) == 8 and all(r["CHANGED"] == 0 and r["CHANGED_SHARE"] is None for r in got)
