"""Screening outcomes read from free-text results.

Screening results are typed by hand ("negative", "Negative", " neg", "POS",
Russian words, blanks).  Each distinct screening of a patient on a date is
given one result class, and positivity is counted per screening type and
calendar year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.config import SCREENING_INDETERMINATE, SCREENING_NEGATIVE, SCREENING_POSITIVE, CascadeProfile
from careflow.functions.expressions import in_year, percent, trimmed
from careflow.operators.extracts import screenings
from careflow.operators.relational import attach_totals
from careflow.plans.cascade import cohort_with_visits, doctor_names
from careflow.sources.registry import Registry


def result_class(result: str = "result") -> Column:
    """'positive', 'negative', 'indeterminate' or 'unknown' for a free-text result."""
    r = F.lower(trimmed(result))
    return (
        F.when(r.isin(*SCREENING_POSITIVE), F.lit("positive"))
        .when(r.isin(*SCREENING_NEGATIVE), F.lit("negative"))
        .when(r.isin(*SCREENING_INDETERMINATE), F.lit("indeterminate"))
        .otherwise(F.lit("unknown"))
    )


def screening_positivity(reg: Registry) -> DataFrame:
    """Screenings per type and year by result class, with the share of positives.

    One row per screening type (``vaccinationid`` and its code-book label)
    and year of the screening date (NULL for undated screenings).  A
    screening is a distinct (patient, date, result, type) row of the
    screening extract.  ``positivity_pct`` is positives over positives plus
    negatives, one place, half to even; indeterminate and unknown results
    are counted but left out of it.  ``patients_positive`` counts distinct
    registration numbers with a positive result.
    """
    s = screenings(reg).withColumn("cls", result_class()).withColumn("year", F.year("scrd").cast("int"))
    counts = s.groupBy("vaccinationid", "year").agg(
        F.count(F.lit(1)).alias("screenings"),
        F.count_if(F.col("cls") == "positive").alias("positive"),
        F.count_if(F.col("cls") == "negative").alias("negative"),
        F.count_if(F.col("cls") == "indeterminate").alias("indeterminate"),
        F.count_if(F.col("cls") == "unknown").alias("unknown"),
        F.count_distinct(F.when(F.col("cls") == "positive", F.col("regnum"))).alias("patients_positive"),
    )
    # One label per code even if the code book repeats a code.
    labels = reg.code_list("codebook", F.col("codeid").alias("vaccinationid"), "code")
    labels = labels.groupBy("vaccinationid").agg(F.min("code").alias("screening"))
    return counts.join(labels, "vaccinationid", "left").select(
        "vaccinationid", "screening", "year", "screenings", "positive", "negative", "indeterminate", "unknown",
        percent("positive", F.col("positive") + F.col("negative"), 1).alias("positivity_pct"),
        "patients_positive",
    )


def screening_history(reg: Registry) -> DataFrame:
    """Seroconversion window per patient and screening type.

    For every registration number and screening type with a positive dated
    screening: the first positive date, the last negative date strictly
    before it (NULL when there is none) and the days between them.  Undated
    screenings and screenings without a registration number are left out;
    indeterminate and unknown results neither open nor close a window.  Both
    sides are reduced to one row per patient, type and date before they are
    joined, so a patient with many screenings never floods one task.
    """
    key = ["regnum", "vaccinationid"]
    s = (
        screenings(reg)
        .where(F.col("regnum").isNotNull() & F.col("scrd").isNotNull())
        .withColumn("cls", result_class())
    )
    first = s.where(F.col("cls") == "positive").groupBy(*key).agg(F.min("scrd").alias("first_positive"))
    negatives = s.where(F.col("cls") == "negative").select(*key, "scrd").distinct()
    before = (
        negatives.join(first, key)
        .where(F.col("scrd") < F.col("first_positive"))
        .groupBy(*key)
        .agg(F.max("scrd").alias("last_negative_before"))
    )
    return first.join(before, key, "left").select(
        *key,
        "first_positive",
        "last_negative_before",
        F.datediff("first_positive", "last_negative_before").alias("window_days"),
    )


def screening_coverage(reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None) -> DataFrame:
    """Share of the living cohort screened in the reporting year, per screening type.

    The cohort is the cascade profile's living cohort at year end (distinct
    registration numbers).  A patient counts as screened for a type with at
    least one screening of that type dated in the year, whatever its result.
    Every type found in the screening table has a row, with 0 when no cohort
    patient was screened; ``pct`` has one place, half to even.
    """
    ids = (cohort if cohort is not None else cohort_with_visits(reg, profile)).select("id").distinct()
    all_screenings = screenings(reg)
    types = reg.visitscreening.select("vaccinationid").distinct()
    types = types.join(reg.code_list("codebook", F.col("codeid").alias("vaccinationid")), "vaccinationid", "left_semi")
    in_cohort = (
        all_screenings.where(in_year("scrd", profile.year))
        .select(F.col("regnum").alias("id"), "vaccinationid")
        .distinct()
        .join(ids, "id", "left_semi")
    )
    screened = in_cohort.groupBy("vaccinationid").agg(F.count(F.lit(1)).alias("screened"))
    counts = types.join(screened, "vaccinationid", "left").select(
        "vaccinationid", F.coalesce(F.col("screened"), F.lit(0)).cast("bigint").alias("screened")
    )
    out = attach_totals(counts, ids.agg(F.count(F.lit(1)).alias("cohort")))
    return out.select("vaccinationid", "screened", "cohort", percent("screened", "cohort", 1).alias("pct"))


def provider_screening_coverage(
    reg: Registry, profile: CascadeProfile = CascadeProfile(), kind: int | None = None, cohort: DataFrame | None = None
) -> DataFrame:
    """Share of each provider's living-cohort patients screened in the reporting year for one type.

    ``kind`` is the screening type (``vaccinationid``), by default the
    profile's default screening type.  A provider's caseload is the distinct
    registration numbers of its cohort patients (provider name as in
    ``cascade_by_provider``; a registration number shared by patients of two
    providers counts for both).  A patient is screened with at least one
    screening of the type dated in the year, whatever its result.  Every
    provider with cohort patients has a row; ``pct`` has one place, half to
    even.  Lowest coverage first, then largest caseload, then name, so
    caseloads where routine screening lapses come first.
    """
    kind = profile.codes.screening_default if kind is None else kind
    c = cohort if cohort is not None else cohort_with_visits(reg, profile)
    caseload = doctor_names(reg, c.select("id", "doctorid")).select("doctorname", "id").distinct()
    screened = (
        screenings(reg, kind)
        .where(in_year("scrd", profile.year))
        .select(F.col("regnum").alias("id"))
        .distinct()
        .withColumn("screened", F.lit(True))
    )
    counts = caseload.join(screened, "id", "left").groupBy("doctorname").agg(
        F.count(F.lit(1)).alias("caseload"),
        F.count_if(F.col("screened")).alias("screened"),
    )
    return counts.select(
        "doctorname", F.lit(kind).cast("int").alias("vaccinationid"), "caseload", "screened",
        percent("screened", "caseload", 1).alias("pct"),
    ).orderBy(F.asc("pct"), F.desc("caseload"), F.asc("doctorname"))
