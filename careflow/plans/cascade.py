"""Care cascade at the end of a reporting year, and the analyses built on its cohort.

The cascade table has one row per living-cohort patient with three
independent flags: in care (a dated last visit), on treatment (a qualifying
December dispensing) and viral load done (a viral-load row in the year).  The
flags are not nested, so the table is never assumed to be a monotone funnel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import CODES, CascadeProfile, Codes
from careflow.functions.expressions import by_year, days_between, elapsed_age, last_order_key, null_or, percent, unite
from careflow.functions.recodes import cd4_class
from careflow.operators import facts
from careflow.operators.cohorts import _living, demographics, exclusion_ids
from careflow.operators.extracts import registered_patients
from careflow.operators.relational import attach_totals, count_by, share_within, zero_filled
from careflow.operators.summaries import COLUMN, ROW, TableSpec, summary_mixed, summary_tables, with_cells
from careflow.sources.registry import Registry

CASCADE_COLUMNS = (
    "patientid", "id", "sex", "route", "age", "age_band3", "last_vdate", "last_status",
    "vl_date", "vl_result", "und1000", "und200", "in_care", "on_art", "vl_done",
)

SUMMARY_VARIABLES = ("sex", "route", "age_band3", "in_care", "on_art", "vl_done", "und1000", "und200")

SUMMARY_TABLES = (
    TableSpec("overall"),
    TableSpec("in_care", "in_care", COLUMN),
    TableSpec("vl_done", "vl_done", COLUMN),
    TableSpec("on_art", "on_art", ROW),
    TableSpec("und1000", "und1000", ROW),
    TableSpec("und200", "und200", ROW),
)


def cohort_with_visits(reg: Registry, profile: CascadeProfile = CascadeProfile(), last_visit: DataFrame | None = None) -> DataFrame:
    """Living cohort (cascade profile) with every patient column and the last visit."""
    lv = last_visit if last_visit is not None else facts.last_visit_cascade(reg, profile.visits_until)
    p = _living(reg, profile.year, lv, profile.codes)
    return demographics(p, elapsed_age("birthdate", profile.as_of), profile.route_msm_label, profile.codes)


def stage_flags(treated: Column) -> dict[str, Column]:
    """The stage flags of a patient with ``last_vdate`` and ``vl_date``."""
    return {
        "in_care": F.when(F.col("last_vdate").isNotNull(), F.lit("Incare")).otherwise(F.lit("NotIncare")),
        "on_art": F.when(treated, F.lit("ART")).otherwise(F.lit("NotART")),
        "vl_done": F.when(F.col("vl_date").isNotNull(), F.lit("VLDone")).otherwise(F.lit("NonVL")),
    }


def _with_stages(reg: Registry, profile: CascadeProfile, cohort: DataFrame) -> DataFrame:
    """Every cohort column plus the latest viral load of the year and the three stage flags."""
    vl = facts.latest_vl_in_year(reg, profile).select("id", "vl_date", "vl_result", "und1000", "und200")
    art = facts.on_treatment_cascade(reg, profile).withColumn("_art", F.lit(True))
    return cohort.join(vl, "id", "left").join(art, "id", "left").withColumns(stage_flags(F.col("_art")))


def staged_cohort(reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None) -> DataFrame:
    """Every cohort column with the latest viral load of the year and the three stage flags.

    The cascade table and the per-provider and per-region cascades are
    projections and groupings of this frame, so a report can store it once.
    """
    c = cohort if cohort is not None else cohort_with_visits(reg, profile)
    return _with_stages(reg, profile, c)


def cascade_table(reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None) -> DataFrame:
    """Patient-level care cascade: one row per living-cohort patient with its three flags."""
    c = cohort if cohort is not None else cohort_with_visits(reg, profile)
    return _with_stages(reg, profile, c).select(*CASCADE_COLUMNS)


def _stage_counts() -> list:
    return [
        F.count(F.lit(1)).alias("living"),
        F.count_if(F.col("in_care") == "Incare").alias("in_care"),
        F.count_if(F.col("on_art") == "ART").alias("on_art"),
        F.count_if(F.col("vl_done") == "VLDone").alias("vl_done"),
        F.count_if(F.col("und1000") == "Und1000").alias("und1000"),
        F.count_if(F.col("und200") == "Und200").alias("und200"),
    ]


def cascade_counts(table: DataFrame) -> DataFrame:
    """The cascade in one row: cohort, in care, on treatment, tested, under 1000, under 200."""
    return table.agg(*_stage_counts())


def _stages_by(staged: DataFrame, key: str) -> DataFrame:
    counts = staged.groupBy(key).agg(*_stage_counts())
    return counts.select(
        key, "living", "in_care", "on_art", "vl_done", "und1000", "und200",
        percent("in_care", "living", 1).alias("pct_in_care"),
        percent("on_art", "living", 1).alias("pct_on_art"),
        percent("vl_done", "living", 1).alias("pct_vl_done"),
        percent("und1000", "vl_done", 1).alias("pct_suppressed"),
    ).orderBy(F.desc("living"), F.asc_nulls_last(key))


def cascade_by_provider(
    reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None, staged: DataFrame | None = None
) -> DataFrame:
    """The cascade per provider name, to compare the quality of caseloads and not only their size.

    Counts as in ``cascade_counts`` for each provider's living-cohort
    patients (a patient with no known provider counts under 'NA NA', and
    namesakes share a row), with shares rounded to one place: in care, on
    treatment and tested as a percent of the provider's cohort, suppressed
    (under 1000) as a percent of the tested.  Largest caseload first.
    ``staged`` (``staged_cohort``) may be passed when already stored.
    """
    staged = staged if staged is not None else staged_cohort(reg, profile, cohort)
    return _stages_by(doctor_names(reg, staged), "doctorname")


def cascade_by_region(
    reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None, staged: DataFrame | None = None
) -> DataFrame:
    """The cascade per region of residence (``regionid``; NULL is its own row), as in ``cascade_by_provider``."""
    staged = staged if staged is not None else staged_cohort(reg, profile, cohort)
    return _stages_by(staged, "regionid")


def suppression_trend(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """Viral suppression per calendar year, from each patient's last viral load of the year.

    Every registered patient with a viral load dated in a year counts as
    tested that year (a last result that is NULL still counts, as in the
    cascade); ``with_result`` counts those whose last result has a value.
    Suppression at 1000 and at 200 is a share of the tested, one place,
    half to even.  Unlike the cascade, no cohort rule applies, so the trend
    shows testing and suppression over the whole history of the registry.
    """
    last = facts.last_vl_per_year(reg, profile.codes)
    counts = last.groupBy("vl_year").agg(
        F.count(F.lit(1)).alias("tested"),
        F.count("vl_result").alias("with_result"),
        F.count_if(F.col("vl_result") < 1000).alias("und1000"),
        F.count_if(F.col("vl_result") < 200).alias("und200"),
    )
    return counts.select(
        "vl_year", "tested", "with_result", "und1000", "und200",
        percent("und1000", "tested", 1).alias("pct_und1000"),
        percent("und200", "tested", 1).alias("pct_und200"),
    ).orderBy("vl_year")


def cascade_by_year(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """The cascade of every year up to the profile's, from what had happened by the end of that year.

    A patient counts in each year from registration to the one before death,
    unless its last status by then is that it left the country.  Events are
    reduced per patient and year before they are joined.
    """
    last, codes = profile.year, profile.codes
    people = registered_patients(reg).select("patientid", F.col("regnum").alias("id"), F.year("regdate").alias("reg"), F.year("deathdate").alias("died"))
    ids = people.select("patientid", "id")

    key = last_order_key(("visitdate", False), ("patstatustid", True))
    seen = reg.visit.where(by_year("visitdate", last)).groupBy("patientid", F.year("visitdate").alias("from")).agg(F.max(key).alias("k"))
    seen = seen.join(ids, "patientid").groupBy("id", "from").agg(F.max("k").alias("k"))
    following = F.lead("from").over(Window.partitionBy("id").orderBy("from"))
    seen = seen.withColumn("to", F.coalesce(following - 1, F.lit(last)))
    status = seen.select("id", F.explode(F.sequence("from", "to")).alias("year"), F.col("k.v1").alias("status"), F.lit(True).alias("seen"))

    treated = facts.on_treatment_by_year(reg, profile).withColumn("art", F.lit(True))
    tests = facts.last_vl_per_year(reg, codes).select("id", F.col("vl_year").alias("year"), "vl_result", F.lit(True).alias("tested"))
    end = F.least(F.lit(last), F.col("died") - 1)
    alive = people.where(F.col("reg") <= end).select("id", F.explode(F.sequence("reg", end)).alias("year"))
    alive = alive.join(exclusion_ids(reg), "id", "left_anti").join(status, ["id", "year"], "left")
    alive = alive.where(null_or("status", F.col("status") != codes.left_country))
    counts = alive.join(treated, ["id", "year"], "left").join(tests, ["id", "year"], "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("diagnosed"), F.count("seen").alias("in_care"), F.count("art").alias("on_art"), F.count("tested").alias("tested"),
        F.count_if(F.col("vl_result") < 1000).alias("und1000"), F.count_if(F.col("vl_result") < 200).alias("und200"),
    )
    first = people.agg(F.min("reg").alias("first")).where(F.col("first") <= last)
    years = first.select(F.explode(F.sequence("first", F.lit(last))).alias("year"))
    return years.join(counts, "year", "left").fillna(0).orderBy("year")


def cohort_characteristics(reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None) -> DataFrame:
    """The cohort in one table, overall and by sex: categories with shares, measurements with mean and deviation.

    ``cell`` has the text of either, ``n (p %)`` or ``mean (sd)``.
    """
    c = doctor_names(reg, cohort if cohort is not None else cohort_with_visits(reg, profile))
    c = c.select("id", "sex", "route", "age", "doctorname", F.col("regionid").alias("region"), F.col("citizenshipid").alias("citizenship"))
    c = c.join(count_by(c, "doctorname").withColumnRenamed("n", "caseload"), "doctorname")
    c = c.join(facts.baseline_cd4(reg, codes=profile.codes).select("id", F.col("cd4").alias("first_cd4")), "id", "left")
    c = c.withColumn("stratum", F.explode(F.array_compact(F.array(F.lit("all"), "sex"))))
    kinds = {v: "categorical" for v in ("route", "region", "citizenship")} | {v: "continuous" for v in ("age", "first_cd4", "caseload")}
    shares, means = summary_mixed(c, list(kinds), kinds, by="stratum")
    none = F.lit(None).cast("double")
    shares = with_cells(shares).select("variable", "level", "stratum", "n", "pct", none.alias("mean"), none.alias("sd"), "cell")
    known = F.struct(F.lit("value").alias("level"), F.col("n"), F.col("mean"), F.col("sd"), F.col("cell"))
    missing = F.struct(F.lit("Unk.").alias("level"), F.col("n_missing").alias("n"), none.alias("mean"), none.alias("sd"), F.col("n_missing").cast("string").alias("cell"))
    means = means.select("variable", "stratum", none.alias("pct"), F.inline(F.array(known, missing))).where("n > 0")
    return shares.unionByName(means)


def cascade_summaries(table: DataFrame, unknown: str = "Unk.") -> DataFrame:
    """Six descriptive tables: overall, column shares by care and testing, row shares by treatment and suppression."""
    return summary_tables(table, SUMMARY_VARIABLES, SUMMARY_TABLES, unknown)


def doctor_names(reg: Registry, patients: DataFrame) -> DataFrame:
    """Attach the provider name ``fname lname`` (a missing part written 'NA'); namesakes share a name."""
    staff = reg.code_list("personell", F.col("personellid").alias("doctorid"), "fname", "lname")
    return patients.join(staff, "doctorid", "left").withColumn("doctorname", unite("fname", "lname"))


def provider_caseload(reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None) -> DataFrame:
    """Cohort patients per provider name, largest first, with the share of the whole cohort (2 places)."""
    c = cohort if cohort is not None else cohort_with_visits(reg, profile)
    per_name = count_by(doctor_names(reg, c.select("doctorid")), "doctorname")
    n_total = c.agg(F.count(F.lit(1)).alias("_N"))
    out = attach_totals(per_name, n_total).select("doctorname", "n", percent("n", "_N", 2).alias("pct"))
    return out.orderBy(F.desc("n"), F.asc("doctorname"))


def small_caseload_patients(reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None) -> DataFrame:
    """Cohort patients whose provider's rounded share is under the review threshold."""
    c = cohort if cohort is not None else cohort_with_visits(reg, profile)
    small = provider_caseload(reg, profile, c).where(F.col("pct") < profile.caseload_review_pct).select("doctorname")
    named = doctor_names(reg, c.select("id", "doctorid"))
    return named.join(small, "doctorname", "left_semi").select("id", "doctorname").distinct()


def route_trend(cohort: DataFrame, after: int = 2010) -> DataFrame:
    """Surviving cohort patients by registration year and route after ``after``, without OTHER or unknown."""
    rows = cohort.where(
        (F.col("regdate") > F.lit(dt.date(after, 12, 31))) & F.col("route").isNotNull() & (F.col("route") != "OTHER")
    )
    return count_by(rows.select(F.year("regdate").cast("int").alias("reg_year"), "route"), "reg_year", "route")


def late_diagnosis_patients(reg: Registry, cohort: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Cohort patients with a first-ever CD4, classified at 200 and 350."""
    cd4 = facts.baseline_cd4(reg, codes=codes)
    return cohort.join(cd4, "id").select(
        "patientid", "id", F.year("regdate").cast("int").alias("reg_year"), "cd4_date", "cd4",
        cd4_class("cd4", 200).alias("cd4_200"), cd4_class("cd4", 350).alias("cd4_350"),
    )


def late_diagnosis_cohort(patients: DataFrame) -> DataFrame:
    """Zero-filled tables of registration year x CD4 class, at 200 and at 350."""
    t200 = zero_filled(patients, ["reg_year"], "cd4_200", ["<200", "200+"], "class").withColumn("measure", F.lit("cd4_200"))
    t350 = zero_filled(patients, ["reg_year"], "cd4_350", ["<350", "350+"], "class").withColumn("measure", F.lit("cd4_350"))
    return t200.unionByName(t350).select("measure", "reg_year", "class", "n")


def late_diagnosis_trend(patients: DataFrame, after: int = 2004) -> DataFrame:
    """Unrounded share of each CD4 class per registration year after ``after``."""
    rows = patients.where(F.col("reg_year") > after)
    return share_within(count_by(rows, "reg_year", "cd4_200"), ["reg_year"]).select("reg_year", "cd4_200", "n", "pct")


def cd4_at_diagnosis(patients: DataFrame) -> DataFrame:
    """Baseline CD4 of the cohort per registration year: patients, quartiles and median.

    ``patients`` is ``late_diagnosis_patients``.  Quartiles are exact and
    interpolate linearly between neighbouring values; each keeps a
    value-to-frequency map per year, so memory grows with the number of
    distinct CD4 values, not with the number of patients.
    """
    return patients.groupBy("reg_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("cd4", 0.25).cast("double").alias("cd4_q1"),
        F.median("cd4").cast("double").alias("cd4_median"),
        F.percentile("cd4", 0.75).cast("double").alias("cd4_q3"),
    ).orderBy("reg_year")


def time_to_treatment(cohort: DataFrame, lag_from: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Exact median days from registration to recorded treatment start, by year and route.

    Only patients with no death at all, registered after ``lag_from``, with
    a non-negative lag and a route other than OTHER (unknown route kept).
    The exact median keeps a value-to-frequency map per group, so its memory
    grows with the number of distinct lags, not with the number of patients.
    """
    rows = cohort.where(
        F.col("deathdate").isNull()
        & (F.col("regdate") > F.lit(lag_from))
        & (F.col("route").isNull() | (F.col("route") != "OTHER"))
    ).withColumn("lag", days_between("regdate", "arvdate"))
    rows = rows.where(F.col("lag") >= 0)
    return rows.groupBy(F.year("regdate").cast("int").alias("reg_year"), "route").agg(
        F.median("lag").cast("double").alias("median_days")
    )
