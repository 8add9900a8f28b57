"""Cross-tabulations, rates and audits over persons, units, charges and notes.

Person-per-unit measures are computed as (unit row) x (persons of the unit key): the
persons are first aggregated to one row per unit key and attribute, then joined to the
unit rows and multiplied, which yields exactly the counts of the person-unit pair join
without ever materialising the pairs. Shares are computed over aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens import vocab
from crashlens.functions import calendar as C
from crashlens.functions import predicates as P
from crashlens.functions import text as X
from crashlens.operators import reports
from crashlens.operators.joins import growing
from crashlens.sources.tables import CrashTables, dedup

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = [*UNIT_KEY, "PRSN_NBR"]


def _per_unit(persons: DataFrame, *attrs: str, **measures) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n")] + [P.count_if(pred).alias(name) for name, pred in measures.items()]
    return persons.groupBy(*UNIT_KEY, *attrs).agg(*aggs)


def _share(df: DataFrame, part: str, whole_group: list[str], name: str) -> DataFrame:
    total = F.sum(part).over(Window.partitionBy(*whole_group))
    return df.withColumn(name, F.col(part) / total)


def injury_severity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit pairs per (body style, injury severity) and their share of the style."""
    per_unit = _per_unit(persons, "PRSN_INJRY_SEV_ID")
    pairs = (units.select(*UNIT_KEY, "VEH_BODY_STYL_ID").join(growing(per_unit), UNIT_KEY)
             .groupBy("VEH_BODY_STYL_ID", "PRSN_INJRY_SEV_ID")
             .agg(F.sum("_n").cast("long").alias("PERSONS")))
    return _share(pairs, "PERSONS", ["VEH_BODY_STYL_ID"], "SHARE")


def fatality_rate_by_make(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Persons, persons killed and the kill rate per vehicle make (pairs of person and unit)."""
    per_unit = _per_unit(persons, _killed=P.is_killed())
    out = (units.select(*UNIT_KEY, "VEH_MAKE_ID").join(growing(per_unit), UNIT_KEY)
           .groupBy("VEH_MAKE_ID")
           .agg(F.sum("_n").cast("long").alias("PERSONS"), F.sum("_killed").cast("long").alias("KILLED")))
    return out.withColumn("KILL_RATE", F.col("KILLED") / F.col("PERSONS"))


def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Charges and crashes per normalised charge text (case and spacing folded)."""
    return (charges.groupBy(X.normalise_text("CHARGE").alias("CHARGE_TEXT"))
            .agg(F.count(F.lit(1)).alias("CHARGES"), F.count_distinct("CRASH_ID").alias("CRASHES")))


def speeding_charges_by_state(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Speeding charges (any letter case) per vehicle licence state, and units charged."""
    per_unit = (charges.where(P.is_speeding_charge_any_case()).groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("_n")))
    return (units.select(*UNIT_KEY, "VEH_LIC_STATE_ID").join(growing(per_unit), UNIT_KEY)
            .groupBy("VEH_LIC_STATE_ID")
            .agg(F.sum("_n").cast("long").alias("SPEEDING_CHARGES"),
                 F.count_distinct("CRASH_ID", "UNIT_NBR").alias("UNITS_CHARGED")))


def repeat_vehicle_vins(units: DataFrame) -> DataFrame:
    """VINs (trimmed, upper-cased) seen in more than one crash, with first and last crash."""
    vins = units.where(F.col("VIN").isNotNull()).select(X.normalise_vin().alias("VIN"), "CRASH_ID")
    return (vins.groupBy("VIN")
            .agg(F.count_distinct("CRASH_ID").alias("N_CRASHES"),
                 F.min("CRASH_ID").alias("FIRST_CRASH_ID"), F.max("CRASH_ID").alias("LAST_CRASH_ID"))
            .where(F.col("N_CRASHES") >= 2))


def motorcycle_helmet_outcomes(persons: DataFrame) -> DataFrame:
    """Motorcycle drivers per helmet use: riders, killed, incapacitated and kill rate."""
    riders = persons.where(F.col("PRSN_TYPE_ID") == vocab.MOTORCYCLE_DRIVER)
    out = riders.groupBy("PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("RIDERS"), P.count_if(P.is_killed()).alias("KILLED"),
        P.count_if(F.col("PRSN_INJRY_SEV_ID") == "INCAPACITATING INJURY").alias("INCAPACITATED"))
    return out.withColumn("KILL_RATE", F.col("KILLED") / F.col("RIDERS"))


def airbag_outcome_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Driver-unit pairs per (body style, airbag outcome), drivers killed and kill rate."""
    per_unit = _per_unit(persons.where(P.is_driver()), "PRSN_AIRBAG_ID", _killed=P.is_killed())
    out = (units.select(*UNIT_KEY, "VEH_BODY_STYL_ID").join(growing(per_unit), UNIT_KEY)
           .groupBy("VEH_BODY_STYL_ID", "PRSN_AIRBAG_ID")
           .agg(F.sum("_n").cast("long").alias("DRIVERS"), F.sum("_killed").cast("long").alias("KILLED")))
    return out.withColumn("KILL_RATE", F.col("KILLED") / F.col("DRIVERS"))


def driver_age_band_severity(persons: DataFrame) -> DataFrame:
    """Drivers per (age band, injury severity) and their share of the band."""
    drivers = persons.where(P.is_driver())
    counts = (drivers.groupBy(C.age_band().alias("AGE_BAND"), "PRSN_INJRY_SEV_ID")
              .agg(F.count(F.lit(1)).alias("DRIVERS")))
    return _share(counts, "DRIVERS", ["AGE_BAND"], "SHARE")


def damage_scale_crosstab(units: DataFrame) -> DataFrame:
    """Units per pair of damage-scale ratings, flagging pairs that count as heavy damage."""
    return (units.groupBy("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
            .agg(F.count(F.lit(1)).alias("UNITS"))
            .withColumn("HEAVY", P.is_heavy_damage_flag()))


def property_damage_terms(damages: DataFrame) -> DataFrame:
    """Word frequencies in property notes: occurrences and notes containing each term.

    ``damages`` has no exact duplicates. Terms are counted inside each note, so that only
    terms and their counts are shuffled, never the notes.
    """
    def counts(terms: Column) -> Column:
        return F.transform(F.array_distinct(terms), lambda term: F.struct(
            term.alias("TERM"), F.size(F.filter(terms, lambda other: other == term)).alias("_n")))

    # The one-element array binds a note's terms, so they are extracted once, not for each term.
    per_note = F.transform(F.array(X.terms("DAMAGED_PROPERTY")), counts)[0]
    notes = damages.where(F.col("DAMAGED_PROPERTY").isNotNull())
    return notes.select(F.inline(per_note)).groupBy("TERM").agg(
        F.sum("_n").cast("long").alias("OCCURRENCES"), F.count(F.lit(1)).alias("NOTES"))


def _fatal_units(persons: DataFrame) -> DataFrame:
    return persons.where(P.is_killed()).select(*UNIT_KEY).distinct().withColumn("_fatal", F.lit(1))


def endorsement_severity(endorsements: DataFrame, persons: DataFrame) -> DataFrame:
    """Per licence endorsement: units, crashes and units with a death."""
    e = endorsements.select("DRVR_LIC_ENDORS_ID", *UNIT_KEY).distinct()
    return (e.join(growing(_fatal_units(persons)), UNIT_KEY, "left")
            .groupBy("DRVR_LIC_ENDORS_ID")
            .agg(F.count(F.lit(1)).alias("UNITS"), F.count_distinct("CRASH_ID").alias("CRASHES"),
                 F.count("_fatal").alias("FATAL_UNITS")))


def restriction_hit_and_run(restrictions: DataFrame, units: DataFrame) -> DataFrame:
    """Per licence restriction: units, hit-and-run units and their share."""
    r = restrictions.select("DRVR_LIC_RESTRIC_ID", *UNIT_KEY).distinct()
    hnr = units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY).distinct().withColumn("_hnr", F.lit(1))
    out = (r.join(growing(hnr), UNIT_KEY, "left").groupBy("DRVR_LIC_RESTRIC_ID")
           .agg(F.count(F.lit(1)).alias("UNITS"), F.count("_hnr").alias("HIT_AND_RUN_UNITS")))
    return out.withColumn("SHARE", F.col("HIT_AND_RUN_UNITS") / F.col("UNITS"))


def insurance_share_by_make(units: DataFrame) -> DataFrame:
    """Units per make and the share with proof of financial responsibility."""
    out = units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("UNITS"), P.count_if(P.is_insured()).alias("INSURED"))
    return out.withColumn("INSURED_SHARE", F.col("INSURED") / F.col("UNITS"))


def unlicensed_driver_share_by_state(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Driver-unit pairs per plate state and the share of unlicensed drivers."""
    unlicensed = (F.col("DRVR_LIC_TYPE_ID") == vocab.UNLICENSED) | (F.col("DRVR_LIC_CLS_ID") == vocab.UNLICENSED)
    per_unit = _per_unit(persons.where(P.is_driver()), _unl=unlicensed)
    out = (units.select(*UNIT_KEY, "VEH_LIC_STATE_ID").join(growing(per_unit), UNIT_KEY)
           .groupBy("VEH_LIC_STATE_ID")
           .agg(F.sum("_n").cast("long").alias("DRIVERS"), F.sum("_unl").cast("long").alias("UNLICENSED")))
    return out.withColumn("SHARE", F.col("UNLICENSED") / F.col("DRIVERS"))


def vehicle_age_fatality(crashes: DataFrame, units: DataFrame, persons: DataFrame,
                         max_age: int = 40) -> DataFrame:
    """Units and units with a death by vehicle age (crash year minus model year)."""
    years = (reports.current_reports(crashes, ["CRASH_TS"]).where(F.col("CRASH_TS").isNotNull())
             .select("CRASH_ID", C.year().alias("_year")))
    aged = (units.where(F.col("VEH_MOD_YEAR").isNotNull()).select(*UNIT_KEY, "VEH_MOD_YEAR")
            .join(years, "CRASH_ID")
            .withColumn("VEH_AGE", (F.col("_year") - F.col("VEH_MOD_YEAR")).cast("int"))
            .where(F.col("VEH_AGE").between(0, max_age)))
    out = (aged.join(growing(_fatal_units(persons)), UNIT_KEY, "left").groupBy("VEH_AGE")
           .agg(F.count(F.lit(1)).alias("UNITS"), F.count("_fatal").alias("FATAL_UNITS")))
    return out.withColumn("SHARE", F.col("FATAL_UNITS") / F.col("UNITS"))


def pileup_crashes(units: DataFrame, persons: DataFrame, min_units: int = 10) -> DataFrame:
    """Crashes with at least ``min_units`` distinct units, with their persons and deaths.

    ``persons`` may hold exact duplicates; they are removed after the few pile-ups are picked.
    """
    big = (units.where(F.col("UNIT_NBR").isNotNull()).groupBy("CRASH_ID")
           .agg(F.count_distinct("UNIT_NBR").alias("N_UNITS"))
           .where(F.col("N_UNITS") >= min_units))
    people = dedup(persons.join(big.select("CRASH_ID"), "CRASH_ID", "left_semi")).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("N_PERSONS"), P.count_if(P.is_killed()).alias("N_KILLED"))
    out = big.join(people, "CRASH_ID", "left")
    return out.select("CRASH_ID", "N_UNITS",
                      F.coalesce("N_PERSONS", F.lit(0)).cast("long").alias("N_PERSONS"),
                      F.coalesce("N_KILLED", F.lit(0)).cast("long").alias("N_KILLED"))


def orphan_person_unit_keys(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Crash-unit keys present in only one of persons and units, with that side's rows."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
                .groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias(name)))

    both = counted(persons, "_p").join(counted(units, "_u"), UNIT_KEY, "full")
    one_side = both.where(F.col("_p").isNull() | F.col("_u").isNull())
    return one_side.select(
        *UNIT_KEY,
        F.when(F.col("_u").isNull(), F.lit("PERSON_ONLY")).otherwise(F.lit("UNIT_ONLY")).alias("SIDE"),
        F.coalesce("_p", "_u").alias("ROWS"))


def crash_facts(crashes: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """One summary row per crash found in crashes, units or persons.

    The four tables are reduced to narrow per-row contributions, unioned and aggregated
    once by CRASH_ID: one shuffle instead of a chain of outer joins.
    """
    zero, one = F.lit(0), F.lit(1)
    null_int = F.lit(None).cast("int")

    def part(df, *, unit=null_int, person=zero, killed=zero, injured=zero, charge=zero,
             speeding=zero, hnr=zero, report=zero, anchor=one):
        return df.select(
            "CRASH_ID", unit.alias("_unit"), person.alias("_person"), killed.alias("_killed"),
            injured.alias("_injured"), charge.alias("_charge"), speeding.alias("_speeding"),
            hnr.alias("_hnr"), report.alias("_report"), anchor.alias("_anchor"))

    def flag(pred):
        return F.when(pred, one).otherwise(zero)

    rows = (part(units, unit=F.col("UNIT_NBR"), hnr=flag(F.col("VEH_HNR_FL") == "Y"))
            .unionByName(part(persons, person=one, killed=flag(P.is_killed()), injured=flag(P.is_injured())))
            .unionByName(part(charges, charge=one, speeding=flag(P.is_speeding_charge()), anchor=zero))
            .unionByName(part(crashes.select("CRASH_ID"), report=one)))
    facts = rows.groupBy("CRASH_ID").agg(
        F.count_distinct("_unit").alias("N_UNITS"),
        F.sum("_person").cast("long").alias("N_PERSONS"),
        F.sum("_killed").cast("long").alias("N_KILLED"),
        F.sum("_injured").cast("long").alias("N_INJURED"),
        F.sum("_charge").cast("long").alias("N_CHARGES"),
        F.sum("_speeding").cast("long").alias("N_SPEEDING_CHARGES"),
        (F.max("_hnr") == 1).alias("HIT_AND_RUN"),
        (F.max("_report") == 1).alias("HAS_REPORT"),
        F.max("_anchor").alias("_anchor"))
    return facts.where(F.col("_anchor") == 1).drop("_anchor")


# Columns of the person-vehicle table: the person's, then the unit's.
PERSON_VEHICLE_PERSON_COLS = (
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID",
    "PRSN_ETHNICITY_ID", "DEATH_CNT", "DRVR_ZIP")
PERSON_VEHICLE_UNIT_COLS = ("VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID")


def person_vehicles(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Each person paired with every unit row of its key; persons without a unit kept once."""
    p = persons.select(*PERSON_VEHICLE_PERSON_COLS)
    u = units.select(*UNIT_KEY, *PERSON_VEHICLE_UNIT_COLS)
    return p.join(u, UNIT_KEY, "left").select(*PERSON_VEHICLE_PERSON_COLS, *PERSON_VEHICLE_UNIT_COLS)


def contributing_factor_fatality(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Units and fatal units per contributing factor, factors normalised for case and spacing.

    A unit cites a factor when either factor column holds it after trimming, collapsing
    inner white space and upper-casing; citing it in both columns counts once. Blank and
    null factors are skipped. A fatal unit has a person row with DEATH_CNT = 1.
    """
    factors = units.select(*UNIT_KEY, F.explode(F.array(
        X.normalise_text("CONTRIB_FACTR_1_ID"), X.normalise_text("CONTRIB_FACTR_2_ID"))).alias("FACTOR"))
    cited = factors.where(F.col("FACTOR").isNotNull() & (F.col("FACTOR") != "")).distinct()
    out = (cited.join(growing(_fatal_units(persons)), UNIT_KEY, "left").groupBy("FACTOR")
           .agg(F.count(F.lit(1)).alias("UNITS"), F.count("_fatal").alias("FATAL_UNITS")))
    return out.withColumn("FATAL_SHARE", F.col("FATAL_UNITS") / F.col("UNITS"))


# Report fields whose corrections are audited, in report order.
CORRECTABLE_FIELDS = ("CRASH_TS", "CNTY_ID", "CITY_NAME", "LATITUDE", "LONGITUDE",
                      "CRASH_SPEED_LIMIT", "WTHR_COND_ID", "LIGHT_COND_ID")


def report_correction_fields(crashes: DataFrame) -> DataFrame:
    """How often corrected re-reports change each field, first report against current.

    Only crashes with at least two distinct reports count. One row per field:
    CHANGED, the crashes whose current report differs from the first in that field
    (null and a value differ; null and null do not), and CHANGED_SHARE of re-reported
    crashes.
    """
    distinct = crashes.dropDuplicates()
    rereported = (distinct.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_reports"))
                  .where(F.col("_reports") >= 2).select("CRASH_ID"))
    subset = distinct.join(rereported, "CRASH_ID", "left_semi")
    first = reports.first_reports(subset).select("CRASH_ID", *[F.col(c).alias(f"_f_{c}") for c in CORRECTABLE_FIELDS])
    last = reports.current_reports(subset).select("CRASH_ID", *CORRECTABLE_FIELDS)
    pairs = first.join(last, "CRASH_ID")
    changed = [P.count_if(~F.col(c).eqNullSafe(F.col(f"_f_{c}"))).alias(c) for c in CORRECTABLE_FIELDS]
    wide = pairs.agg(F.count(F.lit(1)).alias("_crashes"), *changed)
    stacked = wide.select("_crashes", F.explode(F.array(*[
        F.struct(F.lit(c).alias("FIELD"), F.col(c).alias("CHANGED")) for c in CORRECTABLE_FIELDS])).alias("_f"))
    return stacked.select("_f.FIELD", "_f.CHANGED",
                          F.try_divide(F.col("_f.CHANGED"), F.col("_crashes")).alias("CHANGED_SHARE"))


# Driver ZIP formats, tested in this order: (class, pattern on the stored text).
ZIP_FORMATS = (
    ("ALL_ZEROS", r"^0{5}$"),
    ("FIVE_DIGIT", r"^[0-9]{5}$"),
    ("ZIP_PLUS_FOUR", r"^[0-9]{5}-[0-9]{4}$"),
    ("PADDED", r"^\s+[0-9]{5}\s*$|^[0-9]{5}\s+$"),
    ("FOUR_DIGIT", r"^[0-9]{4}$"),
)


def zip_format_audit(persons: DataFrame) -> DataFrame:
    """Person rows and distinct ZIP texts per driver-ZIP format class.

    Classes: ALL_ZEROS, FIVE_DIGIT, ZIP_PLUS_FOUR, PADDED (white space around five digits),
    FOUR_DIGIT, OTHER for any other text, and MISSING for null.
    """
    zip_code = F.col("DRVR_ZIP")
    cls = F.when(zip_code.isNull(), F.lit("MISSING"))
    for name, pattern in ZIP_FORMATS:
        cls = cls.when(zip_code.rlike(pattern), F.lit(name))
    cls = cls.otherwise(F.lit("OTHER"))
    return persons.groupBy(cls.alias("ZIP_FORMAT")).agg(
        F.count(F.lit(1)).alias("PERSONS"), F.count_distinct("DRVR_ZIP").alias("ZIP_CODES"))


def ejection_outcomes_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit pairs per (body style, ejection code): killed and incapacitated counts.

    Compares outcomes of ejected and not ejected occupants within each body style; codes
    compare exactly and nulls are values of their own.
    """
    incapacitated = F.col("PRSN_INJRY_SEV_ID") == "INCAPACITATING INJURY"
    per_unit = _per_unit(persons, "PRSN_EJCT_ID", _killed=P.is_killed(), _incap=incapacitated)
    out = (units.select(*UNIT_KEY, "VEH_BODY_STYL_ID").join(growing(per_unit), UNIT_KEY)
           .groupBy("VEH_BODY_STYL_ID", "PRSN_EJCT_ID")
           .agg(F.sum("_n").cast("long").alias("PERSONS"), F.sum("_killed").cast("long").alias("KILLED"),
                F.sum("_incap").cast("long").alias("INCAPACITATED")))
    return out.withColumn("KILL_RATE", F.col("KILLED") / F.col("PERSONS"))


def citation_reuse(charges: DataFrame) -> DataFrame:
    """Citation numbers found on charges of more than one crash (a data-quality audit).

    One row per non-null CITATION_NBR, compared exactly, with at least two distinct
    CRASH_IDs: the number of crashes and of charge rows carrying it, and the first and
    last crash id.
    """
    cited = charges.where(F.col("CITATION_NBR").isNotNull())
    return (cited.groupBy("CITATION_NBR")
            .agg(F.count_distinct("CRASH_ID").alias("N_CRASHES"), F.count(F.lit(1)).alias("N_CHARGES"),
                 F.min("CRASH_ID").alias("FIRST_CRASH_ID"), F.max("CRASH_ID").alias("LAST_CRASH_ID"))
            .where(F.col("N_CRASHES") >= 2))


def drug_positive_driver_share_by_age_band(persons: DataFrame) -> DataFrame:
    """Drivers per age band with a drug test result, and the share that tested positive.

    A driver is a person whose type contains DRIVER. TESTED counts drivers whose drug
    result is exactly Positive or Negative; POSITIVE those with Positive; other codes
    (NA, Unknown, null) are not tests. Bands as in :func:`driver_age_band_severity`.
    """
    drivers = persons.where(P.is_driver())
    result = F.col("PRSN_DRG_RSLT_ID")
    out = drivers.groupBy(C.age_band().alias("AGE_BAND")).agg(
        F.count(F.lit(1)).alias("DRIVERS"),
        P.count_if(result.isin("Positive", "Negative")).alias("TESTED"),
        P.count_if(result == "Positive").alias("POSITIVE"))
    # A band where nobody was tested has no share (null), not an error.
    return out.withColumn("POSITIVE_SHARE", F.try_divide(F.col("POSITIVE"), F.col("TESTED")))


def death_count_reconciliation(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes whose deaths by person records, by injury severities and by unit records differ.

    Copies of a person or unit are reduced to one row first, so they never raise a number.
    """
    none = F.lit(0)
    people = persons.groupBy(*PERSON_KEY).agg(
        F.max(F.when(P.is_killed(), 1).otherwise(0)).alias("_dead"),
        F.max(F.when(F.col("PRSN_INJRY_SEV_ID") == vocab.KILLED, 1).otherwise(0)).alias("_killed"))
    vehicles = units.groupBy(*UNIT_KEY).agg(F.coalesce(F.max("DEATH_CNT"), none).alias("_deaths"))
    both = people.select("CRASH_ID", "_dead", "_killed", none.alias("_deaths")).unionByName(
        vehicles.select("CRASH_ID", none.alias("_dead"), none.alias("_killed"), "_deaths"))
    counts = both.groupBy("CRASH_ID").agg(
        F.sum("_dead").alias("PERSONS_DEAD"), F.sum("_killed").alias("PERSONS_KILLED"), F.sum("_deaths").alias("UNIT_DEATHS"))
    return counts.where((F.col("PERSONS_DEAD") != F.col("PERSONS_KILLED")) | (F.col("PERSONS_DEAD") != F.col("UNIT_DEATHS")))


def restraint_outcomes_by_seat(persons: DataFrame, restraints: DataFrame) -> DataFrame:
    """Death and injury rates by person type, restraint and airbag; a person recorded with several
    restraints counts under each, one without a record under null."""
    pairs = persons.join(restraints, PERSON_KEY, "left")
    out = pairs.groupBy("PRSN_TYPE_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID").agg(
        F.count(F.lit(1)).alias("PERSONS"), P.count_if(P.is_killed()).alias("KILLED"), P.count_if(P.is_injured()).alias("INJURED"))
    return out.withColumn("DEATH_RATE", F.col("KILLED") / F.col("PERSONS")).withColumn(
        "INJURY_RATE", F.col("INJURED") / F.col("PERSONS"))


def person_master(persons: DataFrame) -> DataFrame:
    """One row per person: each column's one known value, null where copies know none or disagree.

    ``COPIES`` counts the person's distinct rows; ``CONFLICTS`` names the columns on which they
    disagree. A column's least and greatest values tell whether it has one, so a person's copies
    never need to be brought together.
    """
    values = [c for c in persons.columns if c not in PERSON_KEY]
    merged = dedup(persons).groupBy(*PERSON_KEY).agg(
        F.count(F.lit(1)).alias("COPIES"), *[F.min(c).alias(f"_low_{c}") for c in values], *[F.max(c).alias(f"_high_{c}") for c in values])
    agreed = {c: F.col(f"_low_{c}") == F.col(f"_high_{c}") for c in values}
    return merged.select(
        *[c if c in PERSON_KEY else F.when(agreed[c], F.col(f"_low_{c}")).alias(c) for c in persons.columns], "COPIES",
        F.array_compact(F.array(*[F.when(~agreed[c], F.lit(c)) for c in sorted(values)])).alias("CONFLICTS"))


# Arrays of a case file and the extracts they hold.
CASE_PARTS = {
    "UNITS": "units", "PERSONS": "primary_person", "CHARGES": "charges", "DAMAGES": "damages",
    "ENDORSEMENTS": "endorsements", "RESTRICTIONS": "restrictions", "RESTRAINTS": "restraint_use",
}


def case_files(tables: CrashTables) -> DataFrame:
    """One row per crash in any extract: its current report and all distinct rows filed under it.

    Every row of the eight extracts becomes a struct in its table's column; one aggregation by
    crash then collects them all, without a join. Elements are sorted by their columns in order.
    """
    report = [c for c in tables.raw("crashes").columns if c != "CRASH_ID"]
    ranked = reports.report_rank(tables.raw("crashes").columns)
    parts = {"REPORT": tables.raw("crashes").select("CRASH_ID", ranked.alias("REPORT"))}
    for name, table in CASE_PARTS.items():
        rows = tables.raw(table)
        parts[name] = rows.select("CRASH_ID", F.struct(*[c for c in rows.columns if c != "CRASH_ID"]).alias(name))
    rows = None
    for part in parts.values():
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    files = rows.groupBy("CRASH_ID").agg(
        F.max("REPORT").alias("REPORT"), *[F.sort_array(F.collect_set(name)).alias(name) for name in CASE_PARTS])
    ordered = F.when(F.col("REPORT").isNotNull(), F.struct(*[F.col(f"REPORT.{c}").alias(c) for c in report]))
    return files.withColumn("REPORT", ordered)
