"""Whole report jobs: compute, persist shared facts once, and write dated CSV outputs.

Facts used by several outputs (last visits, latest viral loads, the treated
set, the roster) are cut from their lineage with a reliable checkpoint in the
session's shared checkpoint folder, so each event table is reduced once per
run and a lost executor does not force a recomputation from the sources.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.config import AnnualProfile, CascadeProfile, LegacyProfile
from careflow.operators import cohorts, facts
from careflow.operators.relational import restrict_to
from careflow.operators.summaries import with_cells
from careflow.plans import annual, cascade, legacy, screening
from careflow.session import cut_lineage, materialize, run_concurrently
from careflow.sources.loaders import roster_load, roster_reject_count
from careflow.sources.registry import Registry
from careflow.sources.sinks import export_review_list, write_dated_csv


log = logging.getLogger(__name__)

# What the outputs of the cascade report need of the cohort.
COHORT_COLUMNS = (
    "patientid", "id", "regdate", "deathdate", "arvdate", "doctorid", "regionid", "citizenshipid",
    "sex", "route", "age", "age_band3", "last_vdate", "last_status",
)


@dataclass
class ReportOutputs:
    """The main table of a report and the paths it wrote."""

    table: DataFrame
    paths: dict[str, str]


def _today(run_date: dt.date | None) -> dt.date:
    return run_date or dt.date.today()


def run_cascade_report(reg: Registry, out_dir: str, profile: CascadeProfile = CascadeProfile(), run_date: dt.date | None = None) -> ReportOutputs:
    """Cascade table, last-visit table, six summary tables, caseloads, trends and the review export.

    The per-provider and per-region cascades and the screening coverage of
    the cohort are written beside them from the same stored cohort.
    """
    day = _today(run_date)
    lv = materialize(facts.last_visit_cascade(reg, profile.visits_until), "cascade-last-visits")
    cohort = materialize(cascade.cohort_with_visits(reg, profile, lv).select(*COHORT_COLUMNS), "cascade-cohort")
    staged = materialize(cascade.staged_cohort(reg, profile, cohort).select(*cascade.CASCADE_COLUMNS, "doctorid", "regionid"), "cascade-stages")
    table = staged.select(*cascade.CASCADE_COLUMNS)
    late = cut_lineage(cascade.late_diagnosis_patients(reg, cohort, profile.codes))
    outputs = {
        "cascade": table,
        "last_visit": lv,
        "cascade_summaries": with_cells(cascade.cascade_summaries(table)),
        "cohort_characteristics": cascade.cohort_characteristics(reg, profile, cohort),
        "provider_caseload": cascade.provider_caseload(reg, profile, cohort),
        "route_trend": cascade.route_trend(cohort, profile.route_trend_after),
        "late_diagnosis_patients": late,
        "late_diagnosis_cohort": cascade.late_diagnosis_cohort(late),
        "late_diagnosis_trend": cascade.late_diagnosis_trend(late, profile.late_trend_after),
        "time_to_treatment": cascade.time_to_treatment(cohort, profile.treatment_lag_from),
        "cascade_by_provider": cascade.cascade_by_provider(reg, profile, staged=staged),
        "cascade_by_region": cascade.cascade_by_region(reg, profile, staged=staged),
        "screening_coverage": screening.screening_coverage(reg, profile, cohort),
        "provider_screening_coverage": screening.provider_screening_coverage(reg, profile, cohort=cohort),
    }
    tasks = {name: (lambda name=name, df=df: write_dated_csv(df, out_dir, name, day)) for name, df in outputs.items()}
    tasks["provider_review"] = lambda: export_review_list(cascade.small_caseload_patients(reg, profile, cohort), out_dir, day)
    return ReportOutputs(table, run_concurrently(tasks))


def run_legacy_report(reg: Registry, out_dir: str, profile: LegacyProfile = LegacyProfile(), run_date: dt.date | None = None) -> ReportOutputs:
    """Legacy cascade table with its summaries, the emigration summary and the age profile."""
    day = _today(run_date)
    emigrated = cut_lineage(facts.emigrated_before_cutoff(reg, profile))
    table = cut_lineage(legacy.legacy_table(reg, profile, emigrated))
    outputs = {
        "legacy_cascade": table,
        "legacy_summaries": with_cells(legacy.legacy_summaries(table)),
        "emigration_summary": legacy.emigration_summary(reg, profile, emigrated),
        "legacy_age_profile": legacy.legacy_age_profile(reg, profile),
    }
    tasks = {name: (lambda name=name, df=df: write_dated_csv(df, out_dir, name, day)) for name, df in outputs.items()}
    return ReportOutputs(table, run_concurrently(tasks))


def annual_outputs(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> dict[str, DataFrame]:
    """Every annual indicator by output name; shared facts are checkpointed once.

    The viral-load and CD4 rows joined to their visits, which every lab
    indicator starts from, are stored once, so the two large tables are
    joined once per report rather than once per indicator.
    """
    tests = (profile.codes.viral_load, profile.codes.cd4)
    first = run_concurrently(
        {
            "labs": lambda: materialize(reg.lab_visits(tests).drop("result", "centerid"), "annual-lab-visits"),
            "visits": lambda: cut_lineage(facts.annual_visit_span(reg, profile.visits_until, profile.codes)),
            "treated": lambda: cut_lineage(facts.on_treatment_annual(reg, profile)),
            "roster": lambda: cut_lineage(roster_load(reg)),
            "starts": lambda: cut_lineage(facts.start_restart(reg, profile)),
        }
    )
    reg = reg.with_lab_visits(tests, first["labs"])
    treated, roster, starts = (first[k] for k in ("treated", "roster", "starts"))
    lv = first["visits"].where("has_last").select("id", "last_vdate", "last_status")
    fv = first["visits"].select("id", "first_vdate", "first_status")
    second = run_concurrently(
        {
            "latest": lambda: cut_lineage(facts.latest_vl(reg, profile.codes)),
            "repeat": lambda: cut_lineage(facts.repeat_vl_tested(reg, codes=profile.codes)),
            "cohort": lambda: cut_lineage(cohorts.living_cohort_annual(reg, profile, lv)),
            "roster_pts": lambda: materialize(annual.roster_patients(reg, profile, roster), "annual-roster-patients"),
        }
    )
    latest, repeat, cohort, roster_pts = (second[k] for k in ("latest", "repeat", "cohort", "roster_pts"))
    late_new = annual.late_diagnosis_new_patients(reg, profile)
    repeat_roster = annual.repeat_tested_roster(roster_pts, repeat)
    repeat_supp = annual.suppressed(repeat_roster, latest, profile.suppression_threshold)
    supp_band = annual.suppression_by_band(roster_pts, latest, profile.suppression_threshold)
    cd4_year = facts.cd4_in_year(reg, profile.year, profile.codes)
    c = profile.codes
    return {
        "new_registrations": annual.new_registrations(reg, profile),
        "new_case_linkage": annual.new_case_linkage(reg, profile, lv),
        "late_diagnosis_new_patients": late_new,
        "late_diagnosis_new": annual.late_diagnosis_new(late_new),
        "last_visit": lv,
        "stage_diagnosed": annual.stage_diagnosed(cohort),
        "roster_reconciliation": annual.roster_reconciliation(treated, roster),
        "roster_rejects": roster_reject_count(reg),
        "treated_by_age_sex": annual.treated_by_age_sex(roster_pts),
        "treated_idu": annual.treated_idu(roster_pts, profile),
        "initiations_by_record": annual.initiations_by_record(reg, profile),
        "multi_month_dispensing": annual.multi_month_dispensing(reg, profile),
        "repeat_tested_on_treatment_patients": repeat_roster.select("patientid", "id", "band_coarse"),
        "repeat_tested_on_treatment": annual.count_by_band(repeat_roster),
        "repeat_tested_suppressed_patients": repeat_supp.select("patientid", "id", "band_coarse", "vl_date", "vl_result"),
        "repeat_tested_suppressed": annual.count_by_band(repeat_supp),
        "suppressed_coarse": annual.count_by_band(annual.suppressed(roster_pts, latest, profile.suppression_threshold)),
        "suppression_numerator": supp_band.select("band", F.col("suppressed").alias("n")).where(F.col("n") > 0),
        "suppression_denominator": supp_band.select("band", F.col("tested").alias("n")),
        "vl_test_volume": annual.test_volume(reg, c.viral_load, profile),
        "vl_tested_dispensed": latest.join(treated, "id", "left_semi"),
        "start_reconciliation": annual.start_reconciliation(reg, profile, starts),
        "starts_by_group": annual.starts_by_group(reg, profile, starts),
        "restarts_by_group": annual.starts_by_group(reg, profile, starts, restart=True),
        "cd4_test_volume": annual.test_volume(reg, c.cd4, profile),
        "cd4_tested_dispensed": cd4_year.join(treated, "id", "left_semi"),
        "linkage_delay": annual.linkage_delay(reg, profile, fv),
        "stage_in_care": annual.stage_in_care(cohort, lv),
        "stage_containment": annual.stage_containment(restrict_to(cohort, lv, "id"), cohorts.living_cohort_annual(reg, profile)),
        "stage_on_treatment": annual.stage_on_treatment(reg, profile, roster, treated),
        "stage_vl_tested": annual.stage_vl_tested(roster_pts, latest),
        "stage_suppressed": annual.stage_suppressed(roster_pts, latest, (profile.suppression_threshold, profile.low_threshold)),
        "cohort_sex_age_form": annual.cohort_sex_age_form(cohort),
        "cohort_sex_age_long": annual.cohort_sex_age_long(cohort),
        "new_case_crosstabs": annual.new_case_crosstabs(reg, profile),
        "left_in_year": annual.left_in_year(reg, profile, lv),
    }


def run_annual_report(reg: Registry, out_dir: str, profile: AnnualProfile = AnnualProfile(), run_date: dt.date | None = None) -> ReportOutputs:
    """Write every annual indicator to its own dated CSV; the table lists outputs and row counts."""
    day = _today(run_date)
    outputs = annual_outputs(reg, profile)
    paths = run_concurrently(
        {name: (lambda name=name, df=df: write_dated_csv(df, out_dir, name, day)) for name, df in outputs.items()}
    )
    spark = reg.spark
    if not spark.read.csv(paths["stage_containment"], header=True, schema="id long").isEmpty():
        log.error("children in care are missing from the diagnosed stage, see %s", paths["stage_containment"])
    counts = [
        spark.read.schema("c string").option("header", "true").csv(path)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        for name, path in paths.items()
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return ReportOutputs(manifest, paths)
