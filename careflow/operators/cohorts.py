"""Patient cohorts and the demographic recodes attached to them.

A cohort is one row per patient row (``patientid``) with its registration
number ``id``; two patients sharing a registration number are two rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.config import BAND_THREE, CODES, AnnualProfile, CascadeProfile, Codes, LegacyProfile
from careflow.functions.expressions import after_year, by_year, calendar_age, elapsed_age, null_or
from careflow.functions.recodes import age_band, band_coarse, route, route_binary, sex, sex_strict
from careflow.operators import facts
from careflow.operators.extracts import legacy_patients, registered_patients
from careflow.sources.registry import Registry


def exclusion_ids(reg: Registry) -> DataFrame:
    """Registration numbers to leave out: distinct, NULL dropped."""
    return reg.anonymous_ids.where(F.col("id").isNotNull()).select("id").distinct()


def demographics(patients: DataFrame, age: Column, msm_label: str, codes: Codes = CODES) -> DataFrame:
    """Add ``sex``, ``route``, ``age``, ``band_coarse`` and ``age_band3``."""
    return (
        patients.withColumn("sex", sex("genderid", codes))
        .withColumn("route", route("transferid", "sex", msm_label, codes))
        .withColumn("age", age)
        .withColumn("band_coarse", band_coarse("age", "sex"))
        .withColumn("age_band3", age_band("age", BAND_THREE))
    )


def _living(reg: Registry, year: int, last_visit: DataFrame, codes: Codes) -> DataFrame:
    p = registered_patients(reg).where(
        by_year("regdate", year) & (F.col("deathdate").isNull() | after_year("deathdate", year))
    )
    p = p.withColumn("id", F.col("regnum")).join(exclusion_ids(reg), "id", "left_anti")
    visit_cols = [c for c in ("last_vdate", "last_status") if c in last_visit.columns]
    p = p.join(last_visit.select("id", *visit_cols), "id", "left")
    return p.where(null_or("last_status", F.col("last_status") != codes.left_country))


def living_cohort_cascade(reg: Registry, profile: CascadeProfile = CascadeProfile(), last_visit: DataFrame | None = None) -> DataFrame:
    """Living, registered, non-emigrated, non-excluded patients at the end of the year.

    Patients without visits stay; the last status comes from all visits.
    """
    lv = last_visit if last_visit is not None else facts.last_visit_cascade(reg, profile.visits_until)
    p = _living(reg, profile.year, lv, profile.codes)
    p = demographics(p, elapsed_age("birthdate", profile.as_of), profile.route_msm_label, profile.codes)
    return p.select("patientid", "id", "regdate", "doctorid", "sex", "route", "age", "band_coarse", "age_band3")


def living_cohort_annual(reg: Registry, profile: AnnualProfile = AnnualProfile(), last_visit: DataFrame | None = None) -> DataFrame:
    """Annual-profile living cohort: calendar age, annual visits, 'HOMO' route label."""
    lv = last_visit if last_visit is not None else facts.last_visit_annual(reg, profile.visits_until, profile.codes)
    p = _living(reg, profile.year, lv, profile.codes)
    p = demographics(p, calendar_age("birthdate", profile.year), profile.route_msm_label, profile.codes)
    return p.select("patientid", "id", "regdate", "sex", "route", "age", "band_coarse", "age_band3")


def legacy_cohort(reg: Registry, profile: LegacyProfile = LegacyProfile(), emigrated: DataFrame | None = None) -> DataFrame:
    """Registered before the cut-off, not emigrated, not excluded, not recorded dead by then.

    Patients with no visit at all are included; ``deathdate`` is ignored.
    """
    em = emigrated if emigrated is not None else facts.emigrated_before_cutoff(reg, profile)
    p = legacy_patients(reg, profile).withColumn("id", F.col("regnum"))
    p = p.join(em.select("id"), "id", "left_anti").join(exclusion_ids(reg), "id", "left_anti")
    p = p.where(F.col("deathfixdate").isNull() | (F.col("deathfixdate") > F.lit(profile.cutoff)))
    return p.select("patientid", "id")


def citizens(patients: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Nationals only; opt-in, the reports do not apply it."""
    return patients.where(F.col("citizenshipid") == codes.national)


def patient_demographics(reg: Registry, year: int = 2023, codes: Codes = CODES) -> DataFrame:
    """One recoded row per registered patient with every age band used by the reports."""
    p = registered_patients(reg).select(
        F.col("regnum").alias("id"),
        sex("genderid", codes).alias("sex"),
        sex_strict("genderid", codes).alias("sex_strict"),
        "transferid",
        route_binary("transferid", codes).alias("route_binary"),
        calendar_age("birthdate", year).alias("age_cal"),
        elapsed_age("birthdate", dt.date(year, 12, 31)).alias("age_elapsed"),
    )
    return p.select(
        "id",
        "sex",
        "sex_strict",
        route("transferid", "sex", "HOMO", codes).alias("route"),
        "route_binary",
        "age_cal",
        "age_elapsed",
        band_coarse("age_cal", "sex").alias("band_coarse"),
        age_band("age_elapsed", BAND_THREE).alias("band3"),
    )
