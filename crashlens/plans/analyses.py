"""The ten crash analyses, their headline counts and their full tables.

Each analysis is a pure, lazy function from de-duplicated crash tables to a DataFrame:
it prints, writes and collects nothing. Thresholds, k and vocabularies are keyword
arguments whose defaults are the standard questions.

Plan choices that matter at scale:

* Where an analysis only asks whether a crash or unit has a matching row, the join is
  a ``left_semi`` join, so fan-out rows are never materialised.
* Where it counts join fan-out (``speeding_makes``), each side is pre-aggregated to a
  count per (CRASH_ID, UNIT_NBR) first, and the fan-out is a product of counts.
* Filters sit directly on the tables so Catalyst pushes them below the de-duplication
  and into the scan.
* Top-k lists that feed joins are at most k rows and are broadcast; nothing that grows
  with the data is broadcast, however small its files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import vocab
from crashlens.functions import predicates as P
from crashlens.operators import ranking
from crashlens.operators.joins import growing

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def _unit_cols(units: DataFrame, *cols: str) -> DataFrame:
    return units.select(*UNIT_KEY, *cols)


# ---------------------------------------------------------------------------------------
# 1. Crashes with more than two males killed


def multi_male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Crashes in which more than two male persons were killed, with their number.

    A person row counts when its gender is exactly ``MALE`` and ``DEATH_CNT`` is 1; rows
    are counted, not summed.
    """
    males_killed = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & P.is_killed())
    return (males_killed.groupBy("CRASH_ID")
            .agg(F.count(F.lit(1)).alias("NO_OF_MALES_KILLED"))
            .where(F.col("NO_OF_MALES_KILLED") > more_than))


def multi_male_fatality_crash_count(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Headline: how many crashes had more than two males killed (one row)."""
    return multi_male_fatality_crashes(persons, more_than).agg(
        F.count(F.lit(1)).alias("CRASH_COUNT"))


# ---------------------------------------------------------------------------------------
# 2. Two-wheelers


def two_wheelers(units: DataFrame) -> DataFrame:
    """VINs of motorcycle and police-motorcycle unit rows, one per unit row."""
    return (units.where(P.one_of("VEH_BODY_STYL_ID", vocab.TWO_WHEELERS) & F.col("VIN").isNotNull())
            .select("VIN"))


def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Headline: distinct VINs of two-wheelers (one row). Duplicates never matter here."""
    return (units.where(P.one_of("VEH_BODY_STYL_ID", vocab.TWO_WHEELERS))
            .agg(F.count_distinct("VIN").alias("TWO_WHEELER_COUNT")))


# ---------------------------------------------------------------------------------------
# 3. Makes of cars whose driver died with the airbag not deployed


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` makes of cars whose driver died and whose airbag did not deploy.

    Counts distinct VINs per make; ties go to the make ascending, null first. Only the
    person's death count is read, never the unit's.
    """
    drivers = persons.where(P.is_driver() & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED") & P.is_killed())
    cars = _unit_cols(units.where(P.is_car_text()), "VEH_MAKE_ID", "VIN")
    # Existence of a qualifying driver is all that matters for a distinct count.
    fatal_cars = cars.join(growing(drivers.select(*UNIT_KEY)), UNIT_KEY, "left_semi")
    counts = fatal_cars.groupBy("VEH_MAKE_ID").agg(F.count_distinct("VIN").alias("COUNT_VEHICLES"))
    return ranking.top_k(counts, "COUNT_VEHICLES", "VEH_MAKE_ID", k)


# ---------------------------------------------------------------------------------------
# 4. Hit-and-run vehicles with a licensed driver


def licensed_hit_and_run(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct VINs of hit-and-run units whose driver holds a valid licence class."""
    drivers = persons.where(P.is_driver() & P.has_valid_licence_class()).select(*UNIT_KEY)
    hnr = _unit_cols(units.where(F.col("VEH_HNR_FL") == "Y"), "VIN")
    return hnr.join(growing(drivers), UNIT_KEY, "left_semi").agg(F.count_distinct("VIN").alias("NO_OF_VEHICLES"))


# ---------------------------------------------------------------------------------------
# 5. State with most crashes involving a male


def state_male_crash_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per vehicle licence state, the crashes that involve at least one male person."""
    male_crashes = persons.where(F.col("PRSN_GNDR_ID") == "MALE").select("CRASH_ID")
    states = units.select("CRASH_ID", "VEH_LIC_STATE_ID").join(growing(male_crashes), "CRASH_ID", "left_semi")
    return states.groupBy("VEH_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("crash_count"))


def top_state_male_crashes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """The licence state with the most crashes involving a male; ties by state, null first."""
    return ranking.top_k(state_male_crash_counts(persons, units), "crash_count", "VEH_LIC_STATE_ID", 1)


def female_free_state_crashes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """The licence state with the most crashes in which no female person was involved."""
    female_crashes = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE").select("CRASH_ID")
    states = units.select("CRASH_ID", "VEH_LIC_STATE_ID").join(growing(female_crashes), "CRASH_ID", "left_anti")
    counts = states.groupBy("VEH_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("crash_count"))
    return ranking.top_k(counts, "crash_count", "VEH_LIC_STATE_ID", 1)


# ---------------------------------------------------------------------------------------
# 6. Makes ranked third to fifth by casualties


def casualty_counts_by_make(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Injured or killed persons per make (pairs of person and unit row), dense-ranked.

    Persons are counted per unit key first, so the join multiplies counts instead of
    emitting one row per person and unit.
    """
    per_unit = (persons.where(P.is_casualty()).groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("_n")))
    makes = _unit_cols(units.where(F.col("VEH_MAKE_ID") != vocab.NOT_APPLICABLE), "VEH_MAKE_ID")
    counts = (makes.join(growing(per_unit), UNIT_KEY, "inner").groupBy("VEH_MAKE_ID")
              .agg(F.sum("_n").cast("long").alias("CASUALTIES")))
    return ranking.dense_rank_desc(counts, "CASUALTIES", "MAKE_RANK").select(
        "VEH_MAKE_ID", "CASUALTIES", "MAKE_RANK")


def casualty_makes_rank_band(persons: DataFrame, units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Makes whose dense rank by casualties lies in ``[lo, hi]``; ties can add rows."""
    per_unit = (persons.where(P.is_casualty()).groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("_n")))
    makes = _unit_cols(units.where(F.col("VEH_MAKE_ID") != vocab.NOT_APPLICABLE), "VEH_MAKE_ID")
    counts = (makes.join(growing(per_unit), UNIT_KEY, "inner").groupBy("VEH_MAKE_ID")
              .agg(F.sum("_n").alias("CASUALTIES")))
    return ranking.top_dense_band(counts, "CASUALTIES", lo, hi).select("VEH_MAKE_ID")


# ---------------------------------------------------------------------------------------
# 7. Top ethnic group per body style


def _style_ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pair counts per (body style, ethnicity) of units LEFT JOIN persons.

    Persons are pre-counted per (unit key, ethnicity) so that a unit row multiplies a
    small count instead of fanning out; a unit without persons contributes one pair with
    a null ethnicity.
    """
    styles = _unit_cols(
        units.where(~P.one_of("VEH_BODY_STYL_ID", (vocab.NOT_APPLICABLE, vocab.UNKNOWN))),
        "VEH_BODY_STYL_ID")
    per_unit = persons.groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("_n"))
    joined = styles.join(growing(per_unit), UNIT_KEY, "left")
    return (joined.groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
            .agg(F.sum(F.coalesce(F.col("_n"), F.lit(1))).cast("long").alias("PAIRS")))


def body_style_ethnicity_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs per (body style, ethnicity) with their dense rank inside the body style."""
    pairs = _style_ethnicity_pairs(persons, units)
    return ranking.rank_within(pairs, "VEH_BODY_STYL_ID", "PAIRS", "STYLE_RANK").withColumn(
        "STYLE_RANK", F.col("STYLE_RANK").cast("long"))


def top_ethnicity_per_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each body style, its most common ethnicity; tied ethnicities all appear."""
    pairs = _style_ethnicity_pairs(persons, units)
    return ranking.top_per_group(pairs, "VEH_BODY_STYL_ID", "PAIRS").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


# ---------------------------------------------------------------------------------------
# 8. ZIP codes of alcohol-positive car crashes


def alcohol_crash_counts_by_zip(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per driver ZIP, distinct car crashes with a person whose alcohol test was positive."""
    positive = persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())
    cars = units.where(P.is_car()).select(*UNIT_KEY)
    kept = positive.select(*UNIT_KEY, "DRVR_ZIP").join(growing(cars), UNIT_KEY, "left_semi")
    return kept.groupBy("DRVR_ZIP").agg(F.count_distinct("CRASH_ID").alias("crash_count"))


def alcohol_crash_zips(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIPs by alcohol-positive car crashes; ties by ZIP ascending."""
    return ranking.top_k(alcohol_crash_counts_by_zip(persons, units), "crash_count", "DRVR_ZIP", k)


def alcohol_factor_zips(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIPs by car crashes where alcohol contributed, per the unit's factors."""
    drivers = persons.where(P.is_driver() & F.col("DRVR_ZIP").isNotNull()).select(*UNIT_KEY, "DRVR_ZIP")
    cars = units.where(P.is_car() & P.is_alcohol_factor()).select(*UNIT_KEY)
    kept = drivers.join(growing(cars), UNIT_KEY, "left_semi")
    counts = kept.groupBy("DRVR_ZIP").agg(F.count_distinct("CRASH_ID").alias("crash_count"))
    return ranking.top_k(counts, "crash_count", "DRVR_ZIP", k)


# ---------------------------------------------------------------------------------------
# 9. Heavily damaged insured cars with a no-damage property note


def _heavy_insured_crashes(units: DataFrame) -> DataFrame:
    return units.where(P.is_heavy_damage() & P.is_insured() & P.is_car_or_pickup()).select("CRASH_ID")


def insured_heavy_damage_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with a heavily damaged insured car and a note containing ``NO DAMAGE``."""
    notes = damages.where(F.col("DAMAGED_PROPERTY").contains("NO DAMAGE")).select("CRASH_ID")
    return _heavy_insured_crashes(units).join(growing(notes), "CRASH_ID", "left_semi").distinct()


def insured_heavy_damage_crash_count(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Headline: the number of crashes :func:`insured_heavy_damage_crashes` returns."""
    return insured_heavy_damage_crashes(units, damages).agg(F.count(F.lit(1)).alias("CRASH_COUNT"))


def no_property_damage_heavy_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with a heavily damaged insured car and no note that records property damage.

    A note records damage when it is not null, not blank and lacks ``NO DAMAGE``; crashes
    without any note qualify.
    """
    text = F.col("DAMAGED_PROPERTY")
    damage_notes = damages.where(
        text.isNotNull() & (F.trim(text) != "") & ~text.contains("NO DAMAGE")).select("CRASH_ID")
    return _heavy_insured_crashes(units).join(growing(damage_notes), "CRASH_ID", "left_anti").distinct()


# ---------------------------------------------------------------------------------------
# 10. Makes by speeding charges


def speeding_makes(units: DataFrame, charges: DataFrame, persons: DataFrame, k: int = 5,
                   n_states: int = 25, n_colours: int = 10) -> DataFrame:
    """Top ``k`` makes by speeding charges on units with a licensed person.

    Only units whose plate state is among the ``n_states`` and whose colour is among the
    ``n_colours`` commonest (by units rows) count. Every triple of unit row, speeding
    charge and licensed person on the same unit key counts, so the total per unit row is
    charges x persons: both are pre-counted per unit key and multiplied, which gives the
    exact fan-out count without materialising it.
    """
    top_states = ranking.most_frequent_values(units, "VEH_LIC_STATE_ID", n_states).select("VEH_LIC_STATE_ID")
    top_colours = ranking.most_frequent_values(units, "VEH_COLOR_ID", n_colours).select("VEH_COLOR_ID")
    speeding = (charges.where(P.is_speeding_charge()).groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("_charges")))
    licensed = (persons.where(P.has_licence_type()).groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("_persons")))
    eligible = (_unit_cols(units, "VEH_MAKE_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID")
                .join(F.broadcast(top_states), "VEH_LIC_STATE_ID", "left_semi")
                .join(F.broadcast(top_colours), "VEH_COLOR_ID", "left_semi"))
    counts = (eligible.join(growing(speeding), UNIT_KEY).join(growing(licensed), UNIT_KEY)
              .groupBy("VEH_MAKE_ID")
              .agg(F.sum(F.col("_charges") * F.col("_persons")).cast("long").alias("total_offenses")))
    return ranking.top_k(counts, "total_offenses", "VEH_MAKE_ID", k)


def speeding_makes_by_offence_states(units: DataFrame, charges: DataFrame, persons: DataFrame,
                                     k: int = 5, n_states: int = 25, n_colours: int = 10) -> DataFrame:
    """Top ``k`` makes by speeding charges of licensed drivers, as the question asks.

    States are ranked by speeding charges (pairs of charge and unit row) instead of unit
    rows, colours by unit rows; both lists leave null out. A charge counts once per unit
    row when the unit has at least one licensed driver.
    """
    speeding = (charges.where(P.is_speeding_charge()).groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("_charges")))
    unit_charges = _unit_cols(units, "VEH_MAKE_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID").join(growing(speeding), UNIT_KEY)
    state_counts = (unit_charges.where(F.col("VEH_LIC_STATE_ID").isNotNull())
                    .groupBy("VEH_LIC_STATE_ID").agg(F.sum("_charges").alias("_n")))
    top_states = ranking.top_k(state_counts, "_n", "VEH_LIC_STATE_ID", n_states).select("VEH_LIC_STATE_ID")
    colour_counts = (units.where(F.col("VEH_COLOR_ID").isNotNull())
                     .groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("_n")))
    top_colours = ranking.top_k(colour_counts, "_n", "VEH_COLOR_ID", n_colours).select("VEH_COLOR_ID")
    licensed = persons.where(P.is_driver() & P.has_licence_type()).select(*UNIT_KEY)
    counts = (unit_charges
              .join(F.broadcast(top_states), "VEH_LIC_STATE_ID", "left_semi")
              .join(F.broadcast(top_colours), "VEH_COLOR_ID", "left_semi")
              .join(growing(licensed), UNIT_KEY, "left_semi")
              .groupBy("VEH_MAKE_ID").agg(F.sum("_charges").cast("long").alias("total_offenses")))
    return ranking.top_k(counts, "total_offenses", "VEH_MAKE_ID", k)


def most_common_states(units: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` commonest vehicle licence states by units rows; null competes for a place."""
    return ranking.most_frequent_values(units, "VEH_LIC_STATE_ID", n)


def most_common_colors(units: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` commonest vehicle colours by units rows; null competes for a place."""
    return ranking.most_frequent_values(units, "VEH_COLOR_ID", n)
