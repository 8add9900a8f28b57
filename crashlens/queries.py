"""Runnable entry points: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` holds the crash extracts as ``<name>.parquet`` (see
:mod:`crashlens.sources.tables`). Every function reads whole tables, builds the query
lazily and returns the result DataFrame; the caller decides whether to show, count,
collect or write it. Functions of jobs that must persist tables (loading, validation,
merging, fact builds, streams) write under the session's shared checkpoint folder and
return a DataFrame describing or reading back what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from crashlens.models import forecast
from crashlens.operators import reports
from crashlens.plans import analyses as A
from crashlens.plans import builds as B
from crashlens.plans import comparisons as K
from crashlens.plans import patterns as N
from crashlens.plans import profiles as R
from crashlens.plans import releases
from crashlens.plans import survival
from crashlens.plans import timeseries as T
from crashlens.sources import sinks
from crashlens.streaming import jobs as J
from crashlens.sources.tables import CrashTables, dedup_by_unit


def _tables(spark: SparkSession, base_dir: str) -> CrashTables:
    return CrashTables(spark, base_dir)


# The ten analyses and their headline counts -------------------------------------------


def multi_male_fatality_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes with more than two males killed, with the number of such males."""
    return A.multi_male_fatality_crashes(_tables(spark, base_dir).persons)


def multi_male_fatality_crash_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many crashes had more than two males killed (one row)."""
    return A.multi_male_fatality_crash_count(_tables(spark, base_dir).persons)


def two_wheelers(spark: SparkSession, base_dir: str) -> DataFrame:
    """VINs of motorcycles and police motorcycles, one per de-duplicated unit row."""
    return A.two_wheelers(_tables(spark, base_dir).units)


def two_wheeler_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct VINs of two-wheelers. A distinct count ignores duplicate rows, so the raw
    extract is read without a de-duplication shuffle."""
    return A.two_wheeler_count(_tables(spark, base_dir).raw("units"))


def fatal_no_airbag_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 car makes whose driver died with the airbag not deployed, by distinct VINs.
    Only distinct VINs and the existence of a driver count, so raw rows suffice."""
    t = _tables(spark, base_dir)
    return A.fatal_no_airbag_makes(t.raw("primary_person"), t.raw("units"))


def licensed_hit_and_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hit-and-run vehicles whose driver holds a valid licence class."""
    t = _tables(spark, base_dir)
    return A.licensed_hit_and_run(t.raw("primary_person"), t.raw("units"))


def top_state_male_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence state with the most crashes involving a male person."""
    t = _tables(spark, base_dir)
    return A.top_state_male_crashes(t.raw("primary_person"), t.raw("units"))


def state_male_crash_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes involving a male person, per vehicle licence state."""
    t = _tables(spark, base_dir)
    return A.state_male_crash_counts(t.raw("primary_person"), t.raw("units"))


def female_free_state_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence state with the most crashes in which no female was involved."""
    t = _tables(spark, base_dir)
    return A.female_free_state_crashes(t.raw("primary_person"), t.raw("units"))


def casualty_makes_rank_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Makes ranked third to fifth by injured or killed persons, ties included."""
    t = _tables(spark, base_dir)
    return A.casualty_makes_rank_band(t.persons, t.units)


def casualty_counts_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Injured or killed persons per make with the make's dense rank."""
    t = _tables(spark, base_dir)
    return A.casualty_counts_by_make(t.persons, t.units)


def top_ethnicity_per_body_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common ethnicity of the persons in each body style, ties included."""
    t = _tables(spark, base_dir)
    return A.top_ethnicity_per_body_style(t.persons, t.units)


def body_style_ethnicity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person counts per body style and ethnicity with their rank inside the style."""
    t = _tables(spark, base_dir)
    return A.body_style_ethnicity_counts(t.persons, t.units)


def alcohol_crash_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 driver ZIPs by car crashes with an alcohol-positive person."""
    t = _tables(spark, base_dir)
    return A.alcohol_crash_zips(t.raw("primary_person"), t.raw("units"))


def alcohol_crash_counts_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car crashes with an alcohol-positive person, per driver ZIP."""
    t = _tables(spark, base_dir)
    return A.alcohol_crash_counts_by_zip(t.raw("primary_person"), t.raw("units"))


def alcohol_factor_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 driver ZIPs by car crashes where alcohol contributed."""
    t = _tables(spark, base_dir)
    return A.alcohol_factor_zips(t.raw("primary_person"), t.raw("units"))


def insured_heavy_damage_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes with a heavily damaged insured car and a no-damage property note."""
    t = _tables(spark, base_dir)
    return A.insured_heavy_damage_crashes(t.raw("units"), t.raw("damages"))


def insured_heavy_damage_crash_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many crashes the heavy-damage analysis returns (one row)."""
    t = _tables(spark, base_dir)
    return A.insured_heavy_damage_crash_count(t.raw("units"), t.raw("damages"))


def no_property_damage_heavy_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes with a heavily damaged insured car and no note recording property damage."""
    t = _tables(spark, base_dir)
    return A.no_property_damage_heavy_crashes(t.raw("units"), t.raw("damages"))


def speeding_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 makes by speeding charges on units with a licensed person, a top-10 colour
    and a top-25 plate state."""
    t = _tables(spark, base_dir)
    return A.speeding_makes(t.units, t.charges, t.persons)


def speeding_makes_by_offence_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 makes by speeding charges of licensed drivers, states ranked by offences."""
    t = _tables(spark, base_dir)
    return A.speeding_makes_by_offence_states(t.units, t.charges, t.raw("primary_person"))


def most_common_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 commonest vehicle licence states by units rows."""
    return A.most_common_states(_tables(spark, base_dir).units)


def most_common_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 commonest vehicle colours by units rows."""
    return A.most_common_colors(_tables(spark, base_dir).units)


# Time, place and conditions, from each crash's current report --------------------------


def crashes_by_county_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly crash, fatal-crash and death counts per county."""
    t = _tables(spark, base_dir)
    return T.crashes_by_county_month(t.raw("crashes"), t.raw("primary_person"))


def hit_and_run_by_county_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of crashes per county that involve a hit-and-run vehicle."""
    t = _tables(spark, base_dir)
    return T.hit_and_run_by_county_month(t.raw("crashes"), t.raw("units"))


def crash_hour_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes and fatal crashes by weekday and hour of day."""
    t = _tables(spark, base_dir)
    return T.crash_hour_weekday_profile(t.raw("crashes"), t.raw("primary_person"))


def report_lag_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and maximum report lag per county and the share over 30 days late."""
    return T.report_lag_by_county(_tables(spark, base_dir).raw("crashes"))


def weather_light_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fatal-crash share by weather and light condition."""
    t = _tables(spark, base_dir)
    return T.weather_light_severity(t.raw("crashes"), t.raw("primary_person"))


def speed_limit_fatality_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fatal-crash share by posted speed limit."""
    t = _tables(spark, base_dir)
    return T.speed_limit_fatality_rate(t.raw("crashes"), t.raw("primary_person"))


def rolling_30day_deaths_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons killed per county and day, and over the 30 days ending that day."""
    t = _tables(spark, base_dir)
    return T.rolling_30day_deaths_by_county(t.raw("crashes"), t.raw("primary_person"))


def yoy_crash_change_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly crashes per county with the change against the year before."""
    return T.yoy_crash_change_by_county(_tables(spark, base_dir).raw("crashes"))


def county_fatal_rank_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten counties with most fatal crashes in each year, ties included."""
    t = _tables(spark, base_dir)
    return T.county_fatal_rank_by_year(t.raw("crashes"), t.raw("primary_person"))


def late_report_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of crashes per crash month first reported over 30 days late."""
    return T.late_report_share_by_month(_tables(spark, base_dir).raw("crashes"))


# Cross-tabulations, rates and audits ---------------------------------------------------


def injury_severity_by_body_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons per body style and injury severity, with the share of the style."""
    t = _tables(spark, base_dir)
    return R.injury_severity_by_body_style(t.persons, t.units)


def fatality_rate_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of persons killed per vehicle make."""
    t = _tables(spark, base_dir)
    return R.fatality_rate_by_make(t.persons, t.units)


def charge_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charges and crashes per normalised charge text."""
    return R.charge_category_counts(_tables(spark, base_dir).charges)


def speeding_charges_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speeding charges in any letter case per vehicle licence state."""
    t = _tables(spark, base_dir)
    return R.speeding_charges_by_state(t.charges, t.units)


def repeat_vehicle_vins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles by VIN that appear in more than one crash."""
    return R.repeat_vehicle_vins(_tables(spark, base_dir).raw("units"))


def motorcycle_helmet_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths and serious injuries of motorcycle drivers by helmet use."""
    return R.motorcycle_helmet_outcomes(_tables(spark, base_dir).persons)


def airbag_outcome_by_body_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver deaths by airbag outcome and body style."""
    t = _tables(spark, base_dir)
    return R.airbag_outcome_by_body_style(t.persons, t.units)


def driver_age_band_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers' injury severity by age band."""
    return R.driver_age_band_severity(_tables(spark, base_dir).persons)


def damage_scale_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units by their two damage-scale ratings, flagging heavy damage."""
    return R.damage_scale_crosstab(_tables(spark, base_dir).units)


def property_damage_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies in damaged-property notes."""
    return R.property_damage_terms(_tables(spark, base_dir).damages)


def endorsement_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, crashes and fatal units per licence endorsement."""
    t = _tables(spark, base_dir)
    return R.endorsement_severity(t.raw("endorsements"), t.raw("primary_person"))


def restriction_hit_and_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and hit-and-run units per licence restriction."""
    t = _tables(spark, base_dir)
    return R.restriction_hit_and_run(t.raw("restrictions"), t.raw("units"))


def insurance_share_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of units per make with proof of financial responsibility."""
    return R.insurance_share_by_make(_tables(spark, base_dir).units)


def unlicensed_driver_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of unlicensed drivers per plate state of their vehicle."""
    t = _tables(spark, base_dir)
    return R.unlicensed_driver_share_by_state(t.persons, t.units)


def vehicle_age_fatality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of units with a death by vehicle age at the crash."""
    t = _tables(spark, base_dir)
    return R.vehicle_age_fatality(t.raw("crashes"), t.units, t.raw("primary_person"))


def pileup_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes with at least 10 units, with their persons and deaths."""
    t = _tables(spark, base_dir)
    return R.pileup_crashes(t.raw("units"), t.raw("primary_person"))


def orphan_person_unit_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crash-unit keys found only in persons or only in units."""
    t = _tables(spark, base_dir)
    return R.orphan_person_unit_keys(t.persons, t.units)


# Table-building jobs -------------------------------------------------------------------
# Each run writes to a new folder under the session's shared checkpoint folder.


def _with_timestamp_type(df: DataFrame) -> DataFrame:
    """Present wall-clock timestamp columns as Spark's TIMESTAMP type."""
    return df.select(*[
        F.col(c).cast("timestamp").alias(c) if t == "timestamp_ntz" else F.col(c) for c, t in df.dtypes])


def load_crash_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the four analysis extracts, drop exact duplicates and write the clean tables."""
    return B.load_crash_tables(spark, base_dir, sinks.run_folder(spark, "load_crash_tables"))


def validate_crash_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every extract row against the key rules; quarantine failures; count them."""
    return B.validate_crash_extracts(spark, base_dir, sinks.run_folder(spark, "validate_crash_extracts"))


def merge_crash_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the crash reports into a current-state table, one batch per report year in
    arrival order, and return the final table."""
    crashes = _tables(spark, base_dir).raw("crashes")
    table = B.CrashStateTable(spark, sinks.run_folder(spark, "merge_crash_reports"))
    B.merge_by_year(table, crashes)
    current = table.current()
    return _with_timestamp_type(current if current is not None else reports.current_reports(crashes))


def crash_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the crash reports into a history table, one batch per report year, and return every
    version of each report with the time it was valid."""
    crashes = _tables(spark, base_dir).raw("crashes")
    table = B.CrashHistoryTable(spark, sinks.run_folder(spark, "crash_report_history"))
    B.merge_by_year(table, crashes)
    history = table.current()
    return _with_timestamp_type(history if history is not None else reports.report_versions(crashes))


def person_master_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the person master table and the review table of disputed copies; return the master."""
    return B.person_master_build(_tables(spark, base_dir).raw("primary_person"), sinks.run_folder(spark, "person_master_build"))


def crash_case_file_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return one nested case file per crash."""
    out = sinks.run_folder(spark, "crash_case_file_build")
    return B.crash_case_file_build(_tables(spark, base_dir), f"{out}/case_files")


def crash_fact_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return one summary row per crash."""
    out = sinks.run_folder(spark, "crash_fact_build")
    return B.crash_fact_build(_tables(spark, base_dir), f"{out}/crash_facts")


def person_vehicle_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the person-vehicle table."""
    out = sinks.run_folder(spark, "person_vehicle_build")
    return B.person_vehicle_build(_tables(spark, base_dir), f"{out}/person_vehicle")


def crash_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all ten analyses in order, write one CSV folder each, report row counts."""
    return B.crash_report_job(spark, base_dir, sinks.run_folder(spark, "crash_report_job"))


# Sketches, samples, linked crashes and hotspots ----------------------------------------


# Streams over arriving rows ------------------------------------------------------------
# Each run streams the extract into a new folder until caught up and returns its table.


def stream_ingest_crash_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest arriving crash reports, each distinct report once."""
    return J.run_ingest_crash_reports(spark, base_dir, sinks.run_folder(spark, "stream_ingest_crash_reports"))


def stream_current_crash_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state crash table kept up to date from arriving reports."""
    return J.run_current_crash_state(spark, base_dir, sinks.run_folder(spark, "stream_current_crash_state"))


def stream_crash_counts_by_county_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily crash counts per county, moving crashes when corrections arrive."""
    return J.run_crash_counts_by_county_day(
        spark, base_dir, sinks.run_folder(spark, "stream_crash_counts_by_county_day"))


def stream_hourly_counts_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly crash counts per county, each hour closed once reports are 30 days late."""
    return J.run_hourly_counts_watermarked(
        spark, base_dir, sinks.run_folder(spark, "stream_hourly_counts_watermarked"))


def stream_fatal_crash_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Killed persons per crash from the arriving person rows; one alert per crash."""
    _alerts, killed = J.run_fatal_crash_alerts(spark, base_dir, sinks.run_folder(spark, "stream_fatal_crash_alerts"))
    return killed


def stream_charge_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving charges enriched with their vehicle's make, plate state and body style."""
    units = _tables(spark, base_dir).raw("units")
    return J.run_charge_enrichment(spark, base_dir, units, sinks.run_folder(spark, "stream_charge_enrichment"))


def stream_dedup_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving person rows with exact duplicates removed."""
    return J.run_dedup_persons(spark, base_dir, sinks.run_folder(spark, "stream_dedup_persons"))


def stream_running_deaths_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of persons killed per county as person rows arrive."""
    crashes = _tables(spark, base_dir).raw("crashes")
    return J.run_running_deaths_by_county(
        spark, base_dir, crashes, sinks.run_folder(spark, "stream_running_deaths_by_county"))


# Models ----------------------------------------------------------------------------------


# Loading and writing -------------------------------------------------------------------


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person extract with exact duplicate rows removed (whole-row comparison)."""
    return _tables(spark, base_dir).persons


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the two-wheeler VIN list as headered CSV and return what the files hold."""
    path = f"{sinks.run_folder(spark, 'csv_sink')}/Analysis2"
    result = A.two_wheelers(_tables(spark, base_dir).units)
    sinks.write_csv(result, path)
    return sinks.read_csv(spark, path, result.schema)


# Further crash questions -----------------------------------------------------------------


def contributing_factor_fatality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and fatal units per normalised contributing factor."""
    t = _tables(spark, base_dir)
    return R.contributing_factor_fatality(t.raw("units"), t.raw("primary_person"))


def report_correction_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often corrected re-reports change each crash report field."""
    return R.report_correction_fields(_tables(spark, base_dir).raw("crashes"))


def zip_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows per driver-ZIP format class (five digits, ZIP+4, padded, ...)."""
    return R.zip_format_audit(_tables(spark, base_dir).raw("primary_person"))


def ejection_outcomes_by_body_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths and incapacitating injuries of ejected and not ejected persons per body style."""
    t = _tables(spark, base_dir)
    return R.ejection_outcomes_by_body_style(t.persons, t.units)


def citation_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citation numbers that appear on charges of more than one crash."""
    return R.citation_reuse(_tables(spark, base_dir).charges)


def stream_late_report_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly report arrivals per county and the share arriving over 30 days late."""
    return J.run_late_report_monitor(spark, base_dir, sinks.run_folder(spark, "stream_late_report_monitor"))


def drug_positive_driver_share_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers per age band, those with a drug test and the share testing positive."""
    return R.drug_positive_driver_share_by_age_band(_tables(spark, base_dir).persons)


def death_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes whose death counts disagree between persons, severities and units."""
    t = _tables(spark, base_dir)
    return R.death_count_reconciliation(t.raw("primary_person"), t.raw("units"))


def restraint_outcomes_by_seat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Death and injury rates by person type, restraint and airbag."""
    t = _tables(spark, base_dir)
    return R.restraint_outcomes_by_seat(t.persons, t.clean("restraint_use"))


def crash_circumstance_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of circumstances that recur in at least one crash of a hundred, and their deadliness."""
    t = _tables(spark, base_dir)
    return N.crash_circumstance_patterns(t.raw("crashes"), t.raw("units"), t.raw("primary_person"))


def secondary_crashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes that followed another within two hours and five kilometres."""
    return T.secondary_crashes(_tables(spark, base_dir).raw("crashes"))


def county_crash_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected crashes per county and month of 2023, from the reports known when it began."""
    return forecast.county_crash_forecast(_tables(spark, base_dir).raw("crashes"))


def driver_fault_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often groups of drivers cause crashes, compared with how often they are merely hit."""
    t = _tables(spark, base_dir)
    return K.driver_fault_ratio(t.raw("primary_person"), t.raw("units"))


def restraint_effect_within_vehicle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of death with each restraint relative to unrestrained persons in the same vehicles."""
    t = _tables(spark, base_dir)
    return K.restraint_effect_within_vehicle(t.raw("primary_person"), t.raw("restraint_use"))


def late_report_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crashes per county and month as reported so far, and as expected once late reports are in."""
    return T.late_report_completion(_tables(spark, base_dir).raw("crashes"))


def vehicle_recrash_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of vehicles of each body style that haven't crashed again after so many days."""
    t = _tables(spark, base_dir)
    return survival.vehicle_recrash_survival(t.raw("units"), t.raw("crashes"))


def county_package_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a package of all records for each county; return what each package holds."""
    return releases.county_package_export(_tables(spark, base_dir), sinks.run_folder(spark, "county_package_export"))


def public_person_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return person records whose description at least ten released persons share."""
    out = sinks.run_folder(spark, "public_person_release")
    return releases.public_person_release(_tables(spark, base_dir).raw("primary_person"), f"{out}/persons")
