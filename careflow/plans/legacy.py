"""Legacy cascade evaluated at a cut-off date, with the roster flag and emigration summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import BAND_LEGACY_THREE, CODES, Codes, LegacyProfile
from careflow.functions.expressions import elapsed_age
from careflow.functions.recodes import age_band, route_legacy, sex
from careflow.operators import facts
from careflow.operators.cohorts import exclusion_ids
from careflow.operators.extracts import legacy_patients
from careflow.operators.relational import count_by, frequency
from careflow.operators.summaries import COLUMN, TableSpec, summary_tables
from careflow.sources.loaders import roster_load
from careflow.sources.registry import Registry

LEGACY_VARIABLES = ("route", "sex", "age_band3")

LEGACY_TABLES = (
    TableSpec("overall"),
    TableSpec("seen", "seen", COLUMN),
    TableSpec("arv2020", "arv2020", COLUMN),
    TableSpec("art_vl", "art_vl", COLUMN),
    TableSpec("und1000", "und1000", COLUMN),
    TableSpec("und200", "und200", COLUMN),
)


def legacy_demographics(patients: DataFrame, profile: LegacyProfile) -> DataFrame:
    c = profile.codes
    return (
        patients.withColumn("sex", sex("genderid", c))
        .withColumn("route", route_legacy("transferid", "genderid", c))
        .withColumn("age", elapsed_age("birthdate", profile.cutoff))
        .withColumn("age_band3", age_band("age", BAND_LEGACY_THREE))
    )


def legacy_age_profile(reg: Registry, profile: LegacyProfile = LegacyProfile()) -> DataFrame:
    """All legacy-extracted patients by three-way age band at the cut-off, zero-filled."""
    p = legacy_demographics(legacy_patients(reg, profile), profile)
    return frequency(p.select(F.col("age_band3").alias("band")), "band", BAND_LEGACY_THREE.labels)


def legacy_table(reg: Registry, profile: LegacyProfile = LegacyProfile(), emigrated: DataFrame | None = None, roster: DataFrame | None = None) -> DataFrame:
    """Patient-level legacy cascade: cohort, seen flag, last viral load, roster flag."""
    em = emigrated if emigrated is not None else facts.emigrated_before_cutoff(reg, profile)
    ros = roster if roster is not None else roster_load(reg)
    p = legacy_patients(reg, profile).withColumn("id", F.col("regnum"))
    p = p.join(em.select("id"), "id", "left_anti").join(exclusion_ids(reg), "id", "left_anti")
    p = p.where(F.col("deathfixdate").isNull() | (F.col("deathfixdate") > F.lit(profile.cutoff)))
    p = legacy_demographics(p, profile)
    seen = facts.seen_before_cutoff(reg, profile).withColumnRenamed("vst", "seen")
    vl = facts.latest_vl_legacy(reg, profile).select("id", "vl_result", "und1000", "und200")
    t = p.join(seen, "id", "left").join(vl, "id", "left").join(ros.select("id", "arv2020"), "id", "left")
    art_vl = F.when(F.col("vl_result").isNotNull() & (F.col("arv2020") == "y"), F.lit("artvly")).otherwise(F.lit("ndt"))
    return t.select(
        "patientid", "id", "sex", "route", "age", "age_band3", "seen", "vl_result", "und1000", "und200", "arv2020",
        art_vl.alias("art_vl"),
    )


def nationals_cascade(reg: Registry, table: DataFrame, codes: Codes = CODES) -> DataFrame:
    """The legacy cascade (``table``) in one row each for nationals, others and patients of unknown citizenship."""
    who = F.when(F.col("citizenshipid").isNull(), "unknown").when(F.col("citizenshipid") == codes.national, "national").otherwise("other")
    rows = table.join(reg.patient.select("patientid", who.alias("citizenship")), "patientid")
    stages = {
        "patients": F.lit(True), "seen": F.col("seen") == "vy", "on_art": F.col("arv2020") == "y",
        "tested": F.col("vl_result").isNotNull(), "und1000": F.col("und1000") == 1, "und200": F.col("und200") == 1,
    }
    kinds = ("national", "other", "unknown")
    counts = rows.agg(*[F.count_if(c & (F.col("citizenship") == k)).alias(f"{k}_{n}") for k in kinds for n, c in stages.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(k).alias("citizenship"), *[F.col(f"{k}_{n}").alias(n) for n in stages]) for k in kinds])))


def legacy_summaries(table: DataFrame, unknown: str = "Unk.") -> DataFrame:
    """Route, sex and age tables: overall and by seen, roster, tested and suppression flags (column shares)."""
    return summary_tables(table, LEGACY_VARIABLES, LEGACY_TABLES, unknown)


def emigration_summary(reg: Registry, profile: LegacyProfile = LegacyProfile(), emigrated: DataFrame | None = None) -> DataFrame:
    """Emigrants per year of last visit; for the report year, age band by sex with shares."""
    em = emigrated if emigrated is not None else facts.emigrated_before_cutoff(reg, profile)
    by_year = count_by(em, "last_year").select(
        F.lit("by_year").alias("part"), "last_year", F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("string").alias("stratum"), "n", F.lit(None).cast("double").alias("pct"),
    )
    births = (
        legacy_patients(reg, profile)
        .groupBy(F.col("regnum").alias("id"))
        .agg(F.min_by("birthdate", "patientid").alias("birthdate"))
    )
    recent = em.where(F.col("last_year") == profile.report_year).where(F.col("sex").isNotNull()).join(births, "id", "left")
    recent = recent.withColumn("level", age_band(elapsed_age("birthdate", profile.cutoff), BAND_LEGACY_THREE))
    counts = count_by(recent.select("last_year", "level", F.col("sex").alias("stratum")), "last_year", "level", "stratum")
    denom = F.sum(F.when(F.col("level").isNotNull(), F.col("n"))).over(Window.partitionBy("stratum"))
    age_sex = counts.select(
        F.lit("age_sex").alias("part"), "last_year", "level", "stratum", "n",
        F.when(F.col("level").isNotNull(), F.col("n").cast("double") / denom * F.lit(100.0)).alias("pct"),
    )
    return by_year.unionByName(age_sex)
