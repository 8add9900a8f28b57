"""Comparisons between the people of one crash or one vehicle.

Where nobody records miles driven or how violent a crash was, those who share a crash or a vehicle
are the fair comparison: what they have in common cancels out. People are first counted per unit, so
the units of a crash meet as counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import calendar as C
from crashlens.functions import predicates as P
from crashlens.plans.profiles import PERSON_KEY, UNIT_KEY, person_master

UNRESTRAINED = "NONE"


def _is_factor(column: str) -> Column:
    """Whether the column names a contributing factor; blank and NA don't."""
    return F.coalesce(~F.trim(column).isin("", "NA"), F.lit(False))


def driver_fault_ratio(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Drivers by age band and gender in two-unit crashes that one side caused, and the group's share of
    those at fault over its share of those merely hit.

    Drivers who are merely hit stand for who is on the road. A unit is at fault if any of its
    rows has a contributing factor; both units need a driver.
    """
    people = person_master(persons.select(*PERSON_KEY, "PRSN_TYPE_ID", "PRSN_AGE", "PRSN_GNDR_ID"))
    drivers = people.where(P.is_driver()).groupBy(*UNIT_KEY, C.age_band().alias("AGE_BAND"), "PRSN_GNDR_ID").agg(
        F.count(F.lit(1)).alias("_drivers"))
    faults = units.groupBy(*UNIT_KEY).agg(
        F.max(_is_factor("CONTRIB_FACTR_1_ID") | _is_factor("CONTRIB_FACTR_2_ID")).alias("_fault"))
    driven = drivers.select(*UNIT_KEY).distinct().withColumn("_driven", F.lit(1))
    used = faults.join(driven, UNIT_KEY, "left").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("_units"), P.count_if(F.col("_fault")).alias("_at_fault"), F.count("_driven").alias("_driven")).where(
        "_units = 2 AND _at_fault = 1 AND _driven = 2")
    groups = drivers.join(faults, UNIT_KEY).join(used, "CRASH_ID", "left_semi").groupBy("AGE_BAND", "PRSN_GNDR_ID").agg(
        F.sum(F.when(F.col("_fault"), F.col("_drivers")).otherwise(0)).alias("AT_FAULT"),
        F.sum(F.when(F.col("_fault"), 0).otherwise(F.col("_drivers"))).alias("NOT_AT_FAULT"))
    everyone = Window.partitionBy(F.lit(0))  # a row for each age band and gender
    return groups.withColumn("FAULT_RATIO", F.try_divide(
        F.col("AT_FAULT") / F.sum("AT_FAULT").over(everyone), F.col("NOT_AT_FAULT") / F.sum("NOT_AT_FAULT").over(everyone)))


def restraint_effect_within_vehicle(persons: DataFrame, restraints: DataFrame) -> DataFrame:
    """Risk of death with each restraint relative to that of unrestrained persons in the same vehicles.

    Vehicles are weighted as in a Mantel-Haenszel risk ratio. Persons recorded with no restraint
    value, or with several, are left out.
    """
    killed = persons.groupBy(*PERSON_KEY).agg(F.max(F.coalesce(P.is_killed(), F.lit(False))).alias("_killed"))
    worn = restraints.groupBy(*PERSON_KEY).agg(F.min("PRSN_REST_ID").alias("PRSN_REST_ID"), F.max("PRSN_REST_ID").alias("_last")).where(
        F.col("PRSN_REST_ID") == F.col("_last")).drop("_last")
    counts = killed.join(worn, PERSON_KEY).groupBy(*UNIT_KEY, "PRSN_REST_ID").agg(
        F.count(F.lit(1)).alias("_n"), P.count_if(F.col("_killed")).alias("_x"))
    without = counts.where(F.col("PRSN_REST_ID") == UNRESTRAINED).select(*UNIT_KEY, F.col("_n").alias("_m"), F.col("_x").alias("_y"))
    both = counts.where(F.col("PRSN_REST_ID") != UNRESTRAINED).join(without, UNIT_KEY)
    out = both.groupBy("PRSN_REST_ID").agg(
        F.count(F.lit(1)).alias("VEHICLES"), F.sum("_x").alias("KILLED"), F.sum("_y").alias("KILLED_UNRESTRAINED"),
        F.sum(F.expr("_x * _m / (_n + _m)")).alias("_with"), F.sum(F.expr("_y * _n / (_n + _m)")).alias("_without"))
    return out.withColumn("RISK_RATIO", F.try_divide("_with", "_without")).drop("_with", "_without")
