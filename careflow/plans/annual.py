"""Yearly surveillance indicators (annual profile).

"Roster patients" are registered patients, registered by the end of the
year, whose registration number is on the external treatment roster.  They
are not filtered by death, emigration or exclusion.  Stage breakdowns give
the number of distinct ids, then row counts per coarse age-sex band and per
route, with NULL as a level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.config import BAND_FIVE_YEAR, BAND_INITIATION, BAND_JUSTICE, BAND_SUPPRESSION, BAND_TREATMENT, BAND_YOUTH, AnnualProfile
from careflow.functions.expressions import after_year, by_year, calendar_age, days_between, in_year, percent
from careflow.functions.recodes import (
    age_band,
    band_coarse,
    band_coarse_strict,
    cd4_class,
    delay_class,
    route,
    route_binary,
    sex,
    sex_strict,
)
from careflow.operators import facts
from careflow.operators.cohorts import exclusion_ids
from careflow.operators.extracts import lab_extract_annual, registered_patients
from careflow.operators.relational import breakdown, count_by, observed_levels, reconcile, restrict_to, zero_filled
from careflow.sources.loaders import roster_load
from careflow.sources.registry import Registry

STAGE_DIMS = {"band": "band_coarse", "route": "route"}


def annual_patients(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Registered patients with the annual recodes (calendar age, loose and strict sex, route)."""
    c = profile.codes
    p = registered_patients(reg).withColumn("id", F.col("regnum"))
    p = p.withColumn("sex", sex("genderid", c)).withColumn("sex_strict", sex_strict("genderid", c))
    p = p.withColumn("age", calendar_age("birthdate", profile.year))
    p = p.withColumn("route", route("transferid", "sex", profile.route_msm_label, c))
    return p.withColumn("band_coarse", band_coarse("age", "sex"))


def new_registered(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Patients registered in the reporting year."""
    return annual_patients(reg, profile).where(in_year("regdate", profile.year))


def new_registrations(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """New registrations: total, by strict sex, by five-year band with sex."""
    p = new_registered(reg, profile).withColumn("band5", age_band("age", BAND_FIVE_YEAR, "sex_strict"))
    return breakdown(p, "patientid", {"sex": "sex_strict", "band5": "band5"})


def new_case_linkage(reg: Registry, profile: AnnualProfile = AnnualProfile(), last_visit: DataFrame | None = None) -> DataFrame:
    """Whole-number percent of new registrations with a visit on any date.

    ``last_visit`` (``facts.last_visit_annual``, one row per registration
    number with an annual visit) saves a pass over the visits when a report
    already holds it.
    """
    if last_visit is not None:
        linked_ids = last_visit.select("id")
    else:
        visited = facts.annual_visits(reg, profile.codes).select("patientid").distinct()
        linked_ids = visited.join(registered_patients(reg).select("patientid", F.col("regnum").alias("id")), "patientid").select("id").distinct()
    new = new_registered(reg, profile).join(linked_ids.withColumn("_linked", F.lit(1)), "id", "left")
    agg = new.agg(F.count(F.lit(1)).alias("n_new"), F.count("_linked").alias("n_linked"))
    return agg.select("n_new", "n_linked", percent("n_linked", "n_new", 0).alias("pct"))


def late_diagnosis_new_patients(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """New registrations with a first CD4 in the year, classified."""
    cd4 = facts.baseline_cd4(reg, year=profile.year, codes=profile.codes)
    p = new_registered(reg, profile).join(cd4, "id")
    return p.select(
        "patientid", "id", "cd4_date", "cd4",
        band_coarse_strict("age", "sex_strict").alias("band"),
        cd4_class("cd4", 200).alias("cd4_200"),
        cd4_class("cd4", 350).alias("cd4_350"),
    )


def late_diagnosis_new(patients: DataFrame) -> DataFrame:
    return count_by(patients, "band", "cd4_200", "cd4_350")


def stage_diagnosed(cohort: DataFrame) -> DataFrame:
    """Stage breakdown of the annual living cohort."""
    return breakdown(cohort, "id", STAGE_DIMS)


def roster_reconciliation(on_treatment: DataFrame, roster: DataFrame) -> DataFrame:
    """Ids derived as on treatment but not on the roster, and the reverse."""
    return reconcile(on_treatment, roster, "id", "derived_only", "roster_only")


def roster_patients(reg: Registry, profile: AnnualProfile = AnnualProfile(), roster: DataFrame | None = None) -> DataFrame:
    """Registered by the year and on the roster; no death, emigration or exclusion filter."""
    ids = roster if roster is not None else roster_load(reg)
    p = annual_patients(reg, profile).where(by_year("regdate", profile.year))
    return restrict_to(p, ids, "id")


def treated_by_age_sex(roster_pts: DataFrame) -> DataFrame:
    return count_by(roster_pts.select(age_band("age", BAND_TREATMENT, "sex").alias("band")), "band")


def treated_justice_bands(roster_pts: DataFrame, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Roster patients by the age bands of the justice ministry, and those infected through injecting drug use."""
    return roster_pts.groupBy(age_band("age", BAND_JUSTICE).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("transferid") == profile.codes.route_idu).alias("n_idu")
    )


def treated_idu(roster_pts: DataFrame, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    return roster_pts.agg(F.count_if(F.col("transferid") == profile.codes.route_idu).cast("bigint").alias("n"))


def initiations_by_record(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Recorded treatment starts in the year by initiation band, sex and binary route."""
    p = annual_patients(reg, profile).where(in_year("arvdate", profile.year))
    p = p.select(
        age_band("age", BAND_INITIATION).alias("agrg"), "sex", route_binary("transferid", profile.codes).alias("route")
    )
    return count_by(p, "agrg", "sex", "route")


def _with_patients(reg: Registry, per_id: DataFrame, profile: AnnualProfile) -> DataFrame:
    return per_id.join(annual_patients(reg, profile), "id")


def multi_month_dispensing(reg: Registry, profile: AnnualProfile = AnnualProfile(), supply: DataFrame | None = None) -> DataFrame:
    s = supply if supply is not None else facts.supply_length(reg, profile)
    return count_by(_with_patients(reg, s, profile).select(F.col("band_coarse").alias("band"), "supply"), "band", "supply")


def repeat_tested_roster(roster_pts: DataFrame, repeat: DataFrame) -> DataFrame:
    return restrict_to(roster_pts, repeat, "id")


def count_by_band(pts: DataFrame) -> DataFrame:
    return count_by(pts.select(F.col("band_coarse").alias("band")), "band")


def suppressed(pts: DataFrame, latest: DataFrame, threshold: int = 1000) -> DataFrame:
    return pts.join(latest, "id").where(F.col("vl_result") < threshold)


def suppression_by_band(roster_pts: DataFrame, latest: DataFrame, threshold: int = 1000) -> DataFrame:
    """Tested roster patients (denominator) and those under the threshold (numerator) per band."""
    t = roster_pts.join(latest, "id").withColumn("band", age_band("age", BAND_SUPPRESSION, "sex"))
    return t.groupBy("band").agg(
        F.count(F.lit(1)).alias("tested"), F.count_if(F.col("vl_result") < threshold).cast("bigint").alias("suppressed")
    )


def test_volume(reg: Registry, test: int, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Distinct annual-extract rows of one test in the year, NULL ids included."""
    rows = lab_extract_annual(reg, distinct=False, tests=(test,), codes=profile.codes).where(in_year("labdate", profile.year)).distinct()
    return rows.agg(F.count(F.lit(1)).alias("n"))


def start_reconciliation(reg: Registry, profile: AnnualProfile = AnnualProfile(), starts: DataFrame | None = None) -> DataFrame:
    """Starters by recorded start date against starters by start status, both ways."""
    by_record = registered_patients(reg).where(in_year("arvdate", profile.year)).select(F.col("regnum").alias("id"))
    s = starts if starts is not None else facts.start_restart(reg, profile)
    by_status = s.where(F.col("arvfst") == profile.codes.arv_start).select("id")
    return reconcile(by_record, by_status, "id", "record_only", "status_only")


def starts_by_group(reg: Registry, profile: AnnualProfile = AnnualProfile(), starts: DataFrame | None = None, restart: bool = False) -> DataFrame:
    s = starts if starts is not None else facts.start_restart(reg, profile)
    c = profile.codes
    chosen = s.where(F.col("rearvt") == c.arv_restart) if restart else s.where(F.col("arvfst") == c.arv_start)
    return count_by_band(_with_patients(reg, chosen.select("id"), profile))


def linkage_delay(reg: Registry, profile: AnnualProfile = AnnualProfile(), first: DataFrame | None = None) -> DataFrame:
    """Days from registration to first visit for new registrations, per day and as a class."""
    fv = first if first is not None else facts.first_visit(reg, profile.codes)
    p = new_registered(reg, profile).join(fv, "id").withColumn("delay", days_between("regdate", "first_vdate"))
    p = p.withColumn("class", delay_class("delay", profile.linkage_days))
    return breakdown(p, "patientid", {"days": "delay", "class": "class"})


def stage_in_care(cohort: DataFrame, last_visit: DataFrame) -> DataFrame:
    return breakdown(restrict_to(cohort, last_visit, "id"), "id", STAGE_DIMS)


def stage_containment(in_care: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Children of one stage who are missing from another, each worked out by itself; empty when consistent."""
    children = F.col("band_coarse") == "<15"
    return in_care.where(children).select("id").subtract(diagnosed.where(children).select("id"))


def stage_on_treatment(reg: Registry, profile: AnnualProfile, roster: DataFrame, on_treatment: DataFrame) -> DataFrame:
    p = annual_patients(reg, profile).where(by_year("regdate", profile.year))
    a = breakdown(restrict_to(p, roster, "id"), "id", STAGE_DIMS).withColumn("source", F.lit("roster"))
    b = breakdown(restrict_to(p, on_treatment, "id"), "id", STAGE_DIMS).withColumn("source", F.lit("dispensing"))
    return a.unionByName(b).select("source", "breakdown", "level", "n")


def stage_vl_tested(roster_pts: DataFrame, latest: DataFrame) -> DataFrame:
    return breakdown(restrict_to(roster_pts, latest, "id"), "id", STAGE_DIMS)


def stage_suppressed(roster_pts: DataFrame, latest: DataFrame, thresholds: tuple[int, ...] = (1000, 200)) -> DataFrame:
    tested = roster_pts.join(latest.select("id", "vl_result"), "id")
    parts = [
        breakdown(tested.where(F.col("vl_result") < t), "id", STAGE_DIMS).withColumn("threshold", F.lit(t))
        for t in thresholds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("threshold", "breakdown", "level", "n")


def cohort_sex_age_form(cohort: DataFrame) -> DataFrame:
    """Zero-filled sex x three-way band table; NULL sex or band left out."""
    rows = cohort.where(F.col("sex").isNotNull())
    return zero_filled(rows, ["sex"], "age_band3", ["0-14", "15-24", "25+"]).select("sex", "age_band3", "n")


def cohort_sex_age_long(cohort: DataFrame) -> DataFrame:
    """The same counts in long form with NULL kept as a level."""
    return count_by(cohort, "sex", "age_band3")


def new_case_crosstabs(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Region, raw route code and youth band, each against loose sex, zero-filled."""
    p = new_registered(reg, profile).select(
        "sex",
        F.col("regionid").cast("string").alias("region"),
        F.col("transferid").cast("string").alias("transfer"),
        age_band("age", BAND_YOUTH, "sex").alias("youth"),
    )
    sexes = observed_levels(p, "sex", ["M", "F"])
    parts = []
    for dim in ("region", "transfer", "youth"):
        t = zero_filled(p.select(F.col(dim).alias("row_level"), "sex"), ["row_level"], "sex", sexes)
        parts.append(t.withColumn("dim", F.lit(dim)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("dim", "row_level", "sex", "n")


def left_in_year(reg: Registry, profile: AnnualProfile = AnnualProfile(), last_visit: DataFrame | None = None) -> DataFrame:
    """Patients who left the country in the year under the living-cohort rules otherwise."""
    lv = last_visit if last_visit is not None else facts.last_visit_annual(reg, profile.visits_until, profile.codes)
    y = profile.year
    p = annual_patients(reg, profile).where(
        by_year("regdate", y) & (F.col("deathdate").isNull() | after_year("deathdate", y))
    )
    p = p.join(exclusion_ids(reg), "id", "left_anti")
    left = lv.where((F.col("last_status") == profile.codes.left_country) & in_year("last_vdate", y)).select("id")
    p = restrict_to(p, left, "id").withColumn("youth", age_band("age", BAND_YOUTH, "sex"))
    return breakdown(p, "id", {"youth": "youth", "route": "route"})
