"""Named queries over a registry stored as Parquet tables in one folder.

Each function takes a ``SparkSession`` and the folder holding
``{table}.parquet`` and returns a lazy DataFrame; nothing is collected.
The report defaults (year 2023, cut-off 2023-04-01) come from the profiles.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from careflow.config import AnnualProfile, CascadeProfile, LegacyProfile
from careflow.operators import cohorts, extracts, facts
from careflow.operators.summaries import with_cells
from careflow.plans import activity, annual, cascade, data_quality, disclosure, followup, legacy, overlap, pathways, refresh, reports, screening, trends
from careflow.operators.relational import count_by, restrict_to
from careflow.session import materialize, scratch_path
from careflow.sources import loaders, upsert
from careflow.sources.registry import Registry
from careflow.sources.sinks import export_review_list, write_dated_csv

ANNUAL = AnnualProfile()
CASCADE = CascadeProfile()
LEGACY = LegacyProfile()


def _reg(spark: SparkSession, path: str) -> Registry:
    return Registry.from_parquet(spark, path)


# --- extracts ----------------------------------------------------------------


def visit_extract_cascade(spark: SparkSession, path: str) -> DataFrame:
    return extracts.visit_extract_cascade(_reg(spark, path))


def visit_extract_annual(spark: SparkSession, path: str) -> DataFrame:
    return extracts.visit_extract_annual(_reg(spark, path))


def visit_extract_legacy(spark: SparkSession, path: str) -> DataFrame:
    return extracts.visit_extract_legacy(_reg(spark, path), LEGACY)


def lab_extract_cascade(spark: SparkSession, path: str) -> DataFrame:
    return extracts.lab_extract_cascade(_reg(spark, path))


def lab_extract_annual(spark: SparkSession, path: str) -> DataFrame:
    return extracts.lab_extract_annual(_reg(spark, path))


def lab_extract_legacy(spark: SparkSession, path: str) -> DataFrame:
    return extracts.lab_extract_legacy(_reg(spark, path), LEGACY)


def dispensing_extract_cascade(spark: SparkSession, path: str) -> DataFrame:
    return extracts.dispensing_extract_cascade(_reg(spark, path))


def dispensing_extract_annual(spark: SparkSession, path: str) -> DataFrame:
    return extracts.dispensing_extract_annual(_reg(spark, path))


def screening_extract(spark: SparkSession, path: str) -> DataFrame:
    return extracts.screening_extract(_reg(spark, path))


# --- side lists --------------------------------------------------------------


def roster_load(spark: SparkSession, path: str) -> DataFrame:
    return loaders.roster_load(_reg(spark, path))


def exclusion_list_load(spark: SparkSession, path: str) -> DataFrame:
    return loaders.exclusion_list_load(_reg(spark, path))


# --- per-patient facts -------------------------------------------------------


def patient_demographics(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.patient_demographics(_reg(spark, path), ANNUAL.year)


def last_visit_cascade(spark: SparkSession, path: str) -> DataFrame:
    return facts.last_visit_cascade(_reg(spark, path))


def last_visit_annual(spark: SparkSession, path: str) -> DataFrame:
    return facts.last_visit_annual(_reg(spark, path))


def first_visit(spark: SparkSession, path: str) -> DataFrame:
    return facts.first_visit(_reg(spark, path))


def seen_before_cutoff(spark: SparkSession, path: str) -> DataFrame:
    return facts.seen_before_cutoff(_reg(spark, path), LEGACY)


def emigrated_before_cutoff(spark: SparkSession, path: str) -> DataFrame:
    return facts.emigrated_before_cutoff(_reg(spark, path), LEGACY)


def on_treatment_cascade(spark: SparkSession, path: str) -> DataFrame:
    return facts.on_treatment_cascade(_reg(spark, path), CASCADE)


def on_treatment_annual(spark: SparkSession, path: str) -> DataFrame:
    return facts.on_treatment_annual(_reg(spark, path), ANNUAL)


def supply_length(spark: SparkSession, path: str) -> DataFrame:
    return facts.supply_length(_reg(spark, path), ANNUAL)


def start_restart(spark: SparkSession, path: str) -> DataFrame:
    return facts.start_restart(_reg(spark, path), ANNUAL)


def latest_vl(spark: SparkSession, path: str) -> DataFrame:
    return facts.latest_vl(_reg(spark, path))


def latest_vl_2023(spark: SparkSession, path: str) -> DataFrame:
    return facts.latest_vl_in_year(_reg(spark, path), CASCADE)


def repeat_vl_tested(spark: SparkSession, path: str) -> DataFrame:
    return facts.repeat_vl_tested(_reg(spark, path))


def baseline_cd4(spark: SparkSession, path: str) -> DataFrame:
    return facts.baseline_cd4(_reg(spark, path))


def cd4_in_year(spark: SparkSession, path: str) -> DataFrame:
    return facts.cd4_in_year(_reg(spark, path), ANNUAL.year)


# --- cohorts -----------------------------------------------------------------


def living_cohort_cascade(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.living_cohort_cascade(_reg(spark, path), CASCADE)


def living_cohort_annual(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.living_cohort_annual(_reg(spark, path), ANNUAL)


def legacy_cohort(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.legacy_cohort(_reg(spark, path), LEGACY)


# --- annual indicators -------------------------------------------------------


def new_registrations(spark: SparkSession, path: str) -> DataFrame:
    return annual.new_registrations(_reg(spark, path), ANNUAL)


def new_case_linkage(spark: SparkSession, path: str) -> DataFrame:
    return annual.new_case_linkage(_reg(spark, path), ANNUAL)


def late_diagnosis_new(spark: SparkSession, path: str) -> DataFrame:
    return annual.late_diagnosis_new(annual.late_diagnosis_new_patients(_reg(spark, path), ANNUAL))


def stage_diagnosed(spark: SparkSession, path: str) -> DataFrame:
    return annual.stage_diagnosed(cohorts.living_cohort_annual(_reg(spark, path), ANNUAL))


def roster_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return annual.roster_reconciliation(facts.on_treatment_annual(reg, ANNUAL), loaders.roster_load(reg))


def treated_by_age_sex(spark: SparkSession, path: str) -> DataFrame:
    return annual.treated_by_age_sex(annual.roster_patients(_reg(spark, path), ANNUAL))


def treated_justice_bands(spark: SparkSession, path: str) -> DataFrame:
    """Roster patients by the justice ministry's age bands."""
    return annual.treated_justice_bands(annual.roster_patients(_reg(spark, path), ANNUAL), ANNUAL)


def treated_idu(spark: SparkSession, path: str) -> DataFrame:
    return annual.treated_idu(annual.roster_patients(_reg(spark, path), ANNUAL), ANNUAL)


def initiations_by_record(spark: SparkSession, path: str) -> DataFrame:
    return annual.initiations_by_record(_reg(spark, path), ANNUAL)


def multi_month_dispensing(spark: SparkSession, path: str) -> DataFrame:
    return annual.multi_month_dispensing(_reg(spark, path), ANNUAL)


def repeat_tested_on_treatment(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    pts = annual.repeat_tested_roster(annual.roster_patients(reg, ANNUAL), facts.repeat_vl_tested(reg))
    return annual.count_by_band(pts)


def repeat_tested_suppressed(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    pts = annual.repeat_tested_roster(annual.roster_patients(reg, ANNUAL), facts.repeat_vl_tested(reg))
    return annual.count_by_band(annual.suppressed(pts, facts.latest_vl(reg)))


def suppressed_coarse(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return annual.count_by_band(annual.suppressed(annual.roster_patients(reg, ANNUAL), facts.latest_vl(reg)))


def suppression_by_band(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return annual.suppression_by_band(annual.roster_patients(reg, ANNUAL), facts.latest_vl(reg))


def vl_test_volume(spark: SparkSession, path: str) -> DataFrame:
    return annual.test_volume(_reg(spark, path), ANNUAL.codes.viral_load, ANNUAL)


def cd4_test_volume(spark: SparkSession, path: str) -> DataFrame:
    return annual.test_volume(_reg(spark, path), ANNUAL.codes.cd4, ANNUAL)


def vl_tested_dispensed(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return facts.latest_vl(reg).join(facts.on_treatment_annual(reg, ANNUAL), "id", "left_semi")


def cd4_tested_dispensed(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return facts.cd4_in_year(reg, ANNUAL.year).join(facts.on_treatment_annual(reg, ANNUAL), "id", "left_semi")


def start_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return annual.start_reconciliation(_reg(spark, path), ANNUAL)


def starts_by_group(spark: SparkSession, path: str) -> DataFrame:
    return annual.starts_by_group(_reg(spark, path), ANNUAL)


def restarts_by_group(spark: SparkSession, path: str) -> DataFrame:
    return annual.starts_by_group(_reg(spark, path), ANNUAL, restart=True)


def linkage_delay(spark: SparkSession, path: str) -> DataFrame:
    return annual.linkage_delay(_reg(spark, path), ANNUAL)


def stage_in_care(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    lv = facts.last_visit_annual(reg)
    return annual.stage_in_care(cohorts.living_cohort_annual(reg, ANNUAL, lv), lv)


def stage_containment(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    lv = facts.last_visit_annual(reg)
    in_care = restrict_to(cohorts.living_cohort_annual(reg, ANNUAL, lv), lv, "id")
    return annual.stage_containment(in_care, cohorts.living_cohort_annual(reg, ANNUAL))


def stage_on_treatment(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return annual.stage_on_treatment(reg, ANNUAL, loaders.roster_load(reg), facts.on_treatment_annual(reg, ANNUAL))


def stage_vl_tested(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return annual.stage_vl_tested(annual.roster_patients(reg, ANNUAL), facts.latest_vl(reg))


def stage_suppressed(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return annual.stage_suppressed(
        annual.roster_patients(reg, ANNUAL), facts.latest_vl(reg), (ANNUAL.suppression_threshold, ANNUAL.low_threshold)
    )


def cohort_sex_age_form(spark: SparkSession, path: str) -> DataFrame:
    return annual.cohort_sex_age_form(cohorts.living_cohort_annual(_reg(spark, path), ANNUAL))


def new_case_crosstabs(spark: SparkSession, path: str) -> DataFrame:
    return annual.new_case_crosstabs(_reg(spark, path), ANNUAL)


def left_in_year(spark: SparkSession, path: str) -> DataFrame:
    return annual.left_in_year(_reg(spark, path), ANNUAL)


# --- cascade -----------------------------------------------------------------


def cascade_table(spark: SparkSession, path: str) -> DataFrame:
    return cascade.cascade_table(_reg(spark, path), CASCADE)


def cascade_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Descriptive tables of the cascade; the stored tables also have the text cells."""
    summaries = cascade.cascade_summaries(cascade.cascade_table(_reg(spark, path), CASCADE))
    return materialize(with_cells(summaries), "cascade-summaries").drop("cell")


def provider_caseload(spark: SparkSession, path: str) -> DataFrame:
    return cascade.provider_caseload(_reg(spark, path), CASCADE)


def provider_review_list(spark: SparkSession, path: str) -> DataFrame:
    return cascade.small_caseload_patients(_reg(spark, path), CASCADE)


def route_trend(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return cascade.route_trend(cascade.cohort_with_visits(reg, CASCADE), CASCADE.route_trend_after)


def late_diagnosis_cohort(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return cascade.late_diagnosis_cohort(cascade.late_diagnosis_patients(reg, cascade.cohort_with_visits(reg, CASCADE)))


def cd4_at_diagnosis(spark: SparkSession, path: str) -> DataFrame:
    """Quartiles of the cohort's first-ever CD4 per registration year."""
    reg = _reg(spark, path)
    return cascade.cd4_at_diagnosis(cascade.late_diagnosis_patients(reg, cascade.cohort_with_visits(reg, CASCADE)))


def late_diagnosis_trend(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    pts = cascade.late_diagnosis_patients(reg, cascade.cohort_with_visits(reg, CASCADE))
    return cascade.late_diagnosis_trend(pts, CASCADE.late_trend_after)


def time_to_treatment(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return cascade.time_to_treatment(cascade.cohort_with_visits(reg, CASCADE), CASCADE.treatment_lag_from)


def cascade_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The cascade of every reporting year as it stood at that year's end."""
    return cascade.cascade_by_year(_reg(spark, path), CASCADE)


# --- follow-up ---------------------------------------------------------------


def treatment_adherence(spark: SparkSession, path: str) -> DataFrame:
    """Share of the year's days with medication in hand, per living treated patient."""
    return followup.treatment_adherence(_reg(spark, path), CASCADE)


def regimen_switches(spark: SparkSession, path: str) -> DataFrame:
    """Changes between drug regimens per year."""
    return followup.regimen_switches(_reg(spark, path), CASCADE)


def virological_failure(spark: SparkSession, path: str) -> DataFrame:
    """Treated patients whose viral load stayed high on repeated tests."""
    return followup.virological_failure(_reg(spark, path), CASCADE.as_of)


def survival_after_diagnosis(spark: SparkSession, path: str) -> DataFrame:
    """Survival after registration of patients diagnosed late and in time."""
    return followup.survival_after_diagnosis(_reg(spark, path), CASCADE.as_of)


def duplicate_patients(spark: SparkSession, path: str) -> DataFrame:
    """Patients who were registered more than once."""
    return data_quality.duplicate_patients(_reg(spark, path))


# --- legacy ------------------------------------------------------------------


def legacy_age_profile(spark: SparkSession, path: str) -> DataFrame:
    return legacy.legacy_age_profile(_reg(spark, path), LEGACY)


def legacy_table(spark: SparkSession, path: str) -> DataFrame:
    return legacy.legacy_table(_reg(spark, path), LEGACY)


def legacy_summaries(spark: SparkSession, path: str) -> DataFrame:
    return legacy.legacy_summaries(legacy.legacy_table(_reg(spark, path), LEGACY))


def nationals_cascade(spark: SparkSession, path: str) -> DataFrame:
    """The legacy cascade for nationals beside everyone else."""
    reg = _reg(spark, path)
    return legacy.nationals_cascade(reg, legacy.legacy_table(reg, LEGACY), LEGACY.codes)


def emigration_summary(spark: SparkSession, path: str) -> DataFrame:
    return legacy.emigration_summary(_reg(spark, path), LEGACY)


# --- activity ----------------------------------------------------------------


def monthly_dispensing_activity(spark: SparkSession, path: str) -> DataFrame:
    return activity.monthly_dispensing_activity(_reg(spark, path))


def treatment_interruptions(spark: SparkSession, path: str) -> DataFrame:
    """Patients on treatment, new on treatment and back after a gap of over 90 days, per year."""
    return activity.treatment_interruptions(_reg(spark, path), CASCADE)


def retention_in_care(spark: SparkSession, path: str) -> DataFrame:
    """Patients seen in a year and the share of those still alive and in the country seen the next year."""
    return activity.retention_in_care(_reg(spark, path))


def approx_monthly_patients(spark: SparkSession, path: str) -> DataFrame:
    return activity.approx_monthly_patients(_reg(spark, path))


def cascade_in_one_row(spark: SparkSession, path: str) -> DataFrame:
    """Cohort, in care, on treatment, tested and suppressed counts of the cascade."""
    return cascade.cascade_counts(cascade.cascade_table(_reg(spark, path), CASCADE))


def cascade_by_provider(spark: SparkSession, path: str) -> DataFrame:
    """The cascade counts and shares per provider name."""
    return cascade.cascade_by_provider(_reg(spark, path), CASCADE)


def cascade_by_region(spark: SparkSession, path: str) -> DataFrame:
    """The cascade counts and shares per region of residence."""
    return cascade.cascade_by_region(_reg(spark, path), CASCADE)


def suppression_trend(spark: SparkSession, path: str) -> DataFrame:
    """Patients tested and virally suppressed per calendar year, over the whole history."""
    return cascade.suppression_trend(_reg(spark, path), CASCADE)


def screening_history(spark: SparkSession, path: str) -> DataFrame:
    """First positive screening per patient and type, and the last negative before it."""
    return screening.screening_history(_reg(spark, path))


def screening_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Share of the year-end living cohort screened in the year, per screening type."""
    return screening.screening_coverage(_reg(spark, path), CASCADE)


def provider_screening_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Share of each provider's year-end cohort screened in the year for the default screening type."""
    return screening.provider_screening_coverage(_reg(spark, path), CASCADE)


def screening_positivity(spark: SparkSession, path: str) -> DataFrame:
    """Screenings per type and year by result class, with the share of positives."""
    return screening.screening_positivity(_reg(spark, path))




# --- whole jobs --------------------------------------------------------------
# These write their outputs under a fresh folder below the session's shared
# checkpoint folder and return their main table.


def cascade_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_cascade_report(_reg(spark, path), scratch_path(spark, "cascade-report"), CASCADE).table


def annual_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_annual_report(_reg(spark, path), scratch_path(spark, "annual-report"), ANNUAL).table


def legacy_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_legacy_report(_reg(spark, path), scratch_path(spark, "legacy-report"), LEGACY).table


def provider_review_export(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    patients = cascade.small_caseload_patients(reg, CASCADE)
    export_review_list(patients, scratch_path(spark, "provider-review"), datetime.date.today())
    return patients


def recall_list(spark: SparkSession, path: str) -> DataFrame:
    """Patients overdue for a visit, a refill or a viral load, written as one CSV per provider."""
    overdue = materialize(followup.recall_list(_reg(spark, path), CASCADE), "recalls")
    export_review_list(overdue, scratch_path(spark, "recall-lists"), datetime.date.today(), stem="recalls")
    return overdue


def cohort_characteristics(spark: SparkSession, path: str) -> DataFrame:
    """The cohort described overall and by sex; the stored table also has the text cells."""
    return materialize(cascade.cohort_characteristics(_reg(spark, path), CASCADE), "cohort-characteristics").drop("cell")


def registry_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Failed rows per check of the source tables; the rows themselves are set aside in a table."""
    reg = _reg(spark, path)
    return data_quality.quality_report(reg, materialize(data_quality.distorting_rows(reg), "distorting-rows"))


def roster_audit(spark: SparkSession, path: str, roster_csv: str | None = None, excluded_csv: str | None = None) -> DataFrame:
    """Findings on the treatment roster; unreadable entries are set aside in a table.

    The roster and the exclusion list may be given as CSV files with a header.
    """
    reg = _reg(spark, path)
    if roster_csv:
        reg = reg.with_table("art_roster", loaders.read_roster(spark, roster_csv))
    if excluded_csv:
        reg = reg.with_table("anonymous_ids", loaders.read_id_list(spark, excluded_csv))
    materialize(loaders.roster_rejects(reg), "roster-rejects")
    return data_quality.roster_audit(reg, ANNUAL)


def viral_load_text(spark: SparkSession, path: str) -> DataFrame:
    """Viral loads read from typed text; texts that say nothing readable are stored with their counts for review."""
    found = materialize(data_quality.viral_load_text(_reg(spark, path)), "viral-load-texts")
    materialize(count_by(found.where("reading = 'unread'"), "rslttxt"), "unread-viral-loads")
    return found


def registry_load(spark: SparkSession, path: str) -> DataFrame:
    names = ("patient", "visit", "visitstandard", "arvpatient", "visitscreening", "personell", "codebook", "investigation")
    sources = {n: spark.read.parquet(f"{path.rstrip('/')}/{n}.parquet") for n in names}
    return loaders.registry_load(spark, sources, scratch_path(spark, "registry-store"), names)


def lab_result_upsert(spark: SparkSession, path: str) -> DataFrame:
    return upsert.upsert_lab_results(spark, _reg(spark, path).visitstandard, scratch_path(spark, "lab-results"))


def registry_upsert(spark: SparkSession, path: str) -> DataFrame:
    reg = _reg(spark, path)
    return upsert.upsert_registry(spark, reg.patient, reg.visit, scratch_path(spark, "registry"))


def suppression_by_regimen(spark: SparkSession, path: str) -> DataFrame:
    return followup.suppression_by_regimen(_reg(spark, path), CASCADE)


def roster_corrections(spark: SparkSession, path: str) -> DataFrame:
    return data_quality.roster_corrections(_reg(spark, path), ANNUAL)


def cascade_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Applies the entries of the following year month by month and logs how each moved the cascade."""
    return refresh.refresh_by_month(_reg(spark, path), scratch_path(spark, "cascade-refresh"), CASCADE).log()


def cohort_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Patients that every two groups (seen, treated, tested, suppressed) share, per month; the groups are stored as bitmaps."""
    return overlap.overlap(materialize(overlap.as_bitmaps(overlap.monthly_members(_reg(spark, path), CASCADE)), "monthly-groups"))


def care_delays(spark: SparkSession, path: str) -> DataFrame:
    """Typical waiting times after registration for every span of years, from one stored summary per year."""
    return pathways.delays_by_span(materialize(pathways.delay_summaries(pathways.care_delays(_reg(spark, path), ANNUAL)), "delay-summaries"))


def care_paths(spark: SparkSession, path: str) -> DataFrame:
    return pathways.care_paths(_reg(spark, path), CASCADE)


def trend_breaks(spark: SparkSession, path: str) -> DataFrame:
    return trends.trend_breaks(_reg(spark, path), CASCADE.year)


def publishable_counts(spark: SparkSession, path: str) -> DataFrame:
    """The cohort by region and route without small counts, written as CSV."""
    counts = materialize(disclosure.publishable_counts(_reg(spark, path), CASCADE), "publishable-counts")
    write_dated_csv(counts, scratch_path(spark, "publication"), "cohort_by_region_and_route", datetime.date.today())
    return counts


def drug_consumption(spark: SparkSession, path: str) -> DataFrame:
    return activity.drug_consumption(_reg(spark, path), CASCADE)


def report_differences(spark: SparkSession, path: str) -> DataFrame:
    return data_quality.report_differences(_reg(spark, path), CASCADE, ANNUAL, LEGACY)


def merge_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return data_quality.merge_duplicates(_reg(spark, path), scratch_path(spark, "merged-registry"))
