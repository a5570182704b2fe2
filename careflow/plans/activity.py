"""Activity over the whole history: dispensings per month, treatment interruptions and retention per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import CODES, CascadeProfile, Codes
from careflow.functions.expressions import not_in_set, percent, trimmed
from careflow.session import dealt_by
from careflow.sources.registry import Registry


def _monthly_per_patient(reg: Registry) -> DataFrame:
    """Dispensing rows per (patient, month), joined to the registration number.

    Rows are counted per ``patientid`` and month before the join, so the join
    sees one row per patient-month instead of one per dispensing, and a
    patient with a huge share of rows is spread over the months.
    """
    a = reg.arvpatient.where(F.col("arvgetdate").isNotNull()).select(
        "patientid", F.trunc("arvgetdate", "month").alias("month")
    )
    per_pm = dealt_by(a, "patientid", "month").groupBy("patientid", "month").agg(F.count(F.lit(1)).alias("rows"))
    p = reg.patient.select("patientid", F.col("regnum").alias("id"))
    return dealt_by(per_pm, "patientid").join(p, "patientid")


def monthly_dispensing_activity(reg: Registry) -> DataFrame:
    """Dispensings (repeats and unknown ids included) and exact distinct patients per month."""
    per_id = dealt_by(_monthly_per_patient(reg), "id", "month").groupBy("id", "month").agg(F.sum("rows").alias("rows"))
    return per_id.groupBy("month").agg(F.sum("rows").cast("bigint").alias("n_rows"), F.count("id").alias("n_patients"))


def approx_monthly_patients(reg: Registry, rsd: float = 0.01) -> DataFrame:
    """As ``monthly_dispensing_activity`` with a HyperLogLog++ distinct count.

    The sketch has a fixed size per month, so the final aggregation never
    holds a month's id set; ``rsd`` is its relative standard deviation.
    """
    return _monthly_per_patient(reg).groupBy("month").agg(
        F.sum("rows").cast("bigint").alias("n_rows"), F.approx_count_distinct("id", rsd).alias("n_patients_approx")
    )


def dispensing_days(reg: Registry, stop_codes: tuple[int, ...]) -> DataFrame:
    """Dated dispensing days per registration number.

    A day counts when it has a dispensing of a known regimen whose status is
    not one of ``stop_codes`` (a NULL status counts).  Days are made
    distinct per ``patientid`` before the join to registration numbers, so
    a patient with many rows on the same days is reduced map-side and no
    patient ever has more rows than calendar days.  A day repeats only when
    patients sharing a registration number were both dispensed on it; it is
    not made distinct again, which would cost a second shuffle.
    """
    regimens = reg.code_list("codebook", F.col("codeid").alias("arvcombinationid"))
    days = (
        reg.arvpatient.where(F.col("arvgetdate").isNotNull() & not_in_set("arvstatusid", stop_codes))
        .join(regimens, "arvcombinationid", "left_semi")
        .select("patientid", F.col("arvgetdate").alias("day"))
        .distinct()
    )
    ids = reg.patient.where(F.col("regnum").isNotNull()).select("patientid", F.col("regnum").alias("id"))
    return days.join(ids, "patientid").select("id", "day")


def treatment_interruptions(reg: Registry, profile: CascadeProfile = CascadeProfile(), gap_days: int = 90) -> DataFrame:
    """Patients on treatment per calendar year, new ones, and returns after an interruption.

    ``dispensed`` counts registration numbers with a dispensing day in the
    year (see ``dispensing_days``, with the profile's stop codes);
    ``new_on_treatment`` those whose first-ever day falls in the year;
    ``returned_after_gap`` those with a day in the year more than
    ``gap_days`` after their previous day (in any year), that is, back on
    treatment after an interruption.  ``pct_returned`` is a share of the
    dispensed, one place, half to even.  The gap window runs over distinct
    days per patient, so its size is bounded by the calendar, not by how
    many dispensing rows a patient has.  A repeated day gets a gap of 0
    after its first copy, which changes neither flag of its year.
    """
    days = dispensing_days(reg, profile.stop_codes)
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("id").orderBy("day")))
    per_year = (
        days.withColumn("gap", gap)
        .groupBy("id", F.year("day").cast("int").alias("year"))
        .agg(
            F.max(F.col("gap").isNull()).alias("is_new"),
            F.max(F.coalesce(F.col("gap") > gap_days, F.lit(False))).alias("returned"),
        )
    )
    counts = per_year.groupBy("year").agg(
        F.count(F.lit(1)).alias("dispensed"),
        F.count_if("is_new").alias("new_on_treatment"),
        F.count_if("returned").alias("returned_after_gap"),
    )
    return counts.select(
        "year", "dispensed", "new_on_treatment", "returned_after_gap",
        percent("returned_after_gap", "dispensed", 1).alias("pct_returned"),
    ).orderBy("year")


def retention_in_care(reg: Registry, codes: Codes = CODES) -> DataFrame:
    """Patients seen in a year and how many of them are seen again the next year.

    ``seen`` counts registration numbers with a dated visit in the year;
    ``died`` those among them with a death dated in that year or the next;
    ``left`` those, not dead, with a visit in the year recording that they
    left the country; ``retained`` the remaining (eligible) ones with a dated
    visit in the next year, and ``pct_retained`` their share of the
    eligible, one place, half to even.  Only years followed by a year with
    any dated visit have a row, so the latest year is not reported as lost.
    Visits are reduced to one row per patient and year before any join.
    """
    left_code = codes.left_country
    per_patient = (
        reg.visit.where(F.col("visitdate").isNotNull())
        .groupBy("patientid", F.year("visitdate").cast("int").alias("year"))
        .agg(F.max((F.col("patstatustid") == left_code)).alias("left"))
    )
    people = reg.patient.where(F.col("regnum").isNotNull()).select(
        "patientid", F.col("regnum").alias("id"), F.year("deathdate").cast("int").alias("death_year")
    )
    deaths = people.groupBy("id").agg(F.min("death_year").alias("death_year"))
    seen = (
        per_patient.join(people.select("patientid", "id"), "patientid")
        .groupBy("id", "year")
        .agg(F.max(F.coalesce(F.col("left"), F.lit(False))).alias("left"))
    )
    following = F.lead("year").over(Window.partitionBy("id").orderBy("year"))
    rows = (
        seen.withColumn("back", following == F.col("year") + 1)
        .join(deaths, "id", "left")
        .withColumn("died", F.coalesce(F.col("death_year") <= F.col("year") + 1, F.lit(False)))
        .withColumn("gone", F.col("left") & ~F.col("died"))
    )
    counts = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("seen"),
        F.count_if("died").alias("died"),
        F.count_if("gone").alias("left"),
        F.count_if(~F.col("died") & ~F.col("gone") & F.coalesce(F.col("back"), F.lit(False))).alias("retained"),
    )
    followed = counts.select((F.col("year") - 1).alias("year"))
    eligible = F.col("seen") - F.col("died") - F.col("left")
    return counts.join(followed, "year", "left_semi").select(
        "year", "seen", "died", "left", eligible.alias("eligible"), "retained",
        percent("retained", eligible, 1).alias("pct_retained"),
    ).orderBy("year")


def drug_consumption(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """Days covered with each single drug and supplies handed out, per calendar month.

    Supplies overlap as often as they were given.  They are counted per day,
    regimen and length first; only these counts are spread over months and drugs.
    """
    c = profile.codes
    given = reg.arvpatient.where(F.col("arvgetdate").isNotNull() & not_in_set("arvstatusid", profile.stop_codes)).distinct()
    days = F.when(F.col("arvstatusid").isin(*c.supply_three_month), 90).when(F.col("arvstatusid").isin(*c.supply_six_month), 180).otherwise(30)
    supplies = given.groupBy("arvgetdate", "arvcombinationid", days.alias("days")).agg(F.count(F.lit(1)).alias("n"))
    drugs = F.array_distinct(F.filter(F.transform(F.split("code", r"\+"), trimmed), lambda drug: drug != ""))
    regimens = reg.code_list("codebook", F.col("codeid").alias("arvcombinationid"), drugs.alias("drugs"))
    last_day = F.date_add("arvgetdate", F.col("days") - 1)
    months = F.sequence(F.trunc("arvgetdate", "month"), F.trunc(last_day, "month"), F.expr("interval 1 month"))
    spread = supplies.join(regimens, "arvcombinationid").select("*", last_day.alias("last_day"), F.explode(months).alias("month"))
    covered = F.date_diff(F.least("last_day", F.last_day("month")), F.greatest("arvgetdate", "month")) + 1
    handed_out = F.when(F.col("month") == F.trunc("arvgetdate", "month"), F.col("n")).otherwise(0)
    per_regimen = spread.groupBy("month", "drugs").agg(F.sum(covered * F.col("n")).alias("patient_days"), F.sum(handed_out).alias("handed_out"))
    return per_regimen.select("month", F.explode("drugs").alias("drug"), "patient_days", "handed_out").groupBy("month", "drug").agg(
        F.sum("patient_days").alias("patient_days"), F.sum("handed_out").alias("handed_out")
    )
