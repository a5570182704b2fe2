"""Follow-up of single patients: recalls, adherence, regimen changes, failing treatment and survival.

Events are reduced per ``patientid`` and day before they meet the patient
table, so repeated rows cost nothing after the first stage and a window over
one patient never holds more rows than there are calendar days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import CODES, CascadeProfile, Codes
from careflow.functions.expressions import by_year, in_set, not_in_set
from careflow.functions.recodes import cd4_class, supply_days
from careflow.operators import facts
from careflow.operators.cohorts import exclusion_ids, living_cohort_cascade
from careflow.operators.extracts import registered_patients
from careflow.operators.relational import as_of_join
from careflow.plans.cascade import doctor_names
from careflow.session import dealt_by
from careflow.sources.registry import Registry


def _ids(reg: Registry) -> DataFrame:
    return registered_patients(reg).select("patientid", F.col("regnum").alias("id"))


def _supplies(reg: Registry, profile: CascadeProfile) -> DataFrame:
    """Dated dispensings of a known regimen whose status is not a stop code."""
    regimens = reg.code_list("codebook", F.col("codeid").alias("arvcombinationid"))
    rows = reg.arvpatient.where(F.col("arvgetdate").isNotNull() & not_in_set("arvstatusid", profile.stop_codes))
    return rows.join(regimens, "arvcombinationid", "left_semi")


def _latest(reg: Registry, rows: DataFrame, day: Column, name: str) -> DataFrame:
    """The latest ``day`` per registration number, from rows with a ``patientid``."""
    per_patient = rows.groupBy("patientid").agg(F.max(day).alias("d"))
    return per_patient.join(_ids(reg), "patientid").groupBy("id").agg(F.max("d").alias(name))


def recall_list(
    reg: Registry, profile: CascadeProfile = CascadeProfile(), visit_days: int = 365, viral_load_days: int = 365, refill_days: int = 28
) -> DataFrame:
    """Living patients overdue for a visit, a refill or a viral load at the end of the year.

    One row per patient and overdue ``action``.  ``since`` is the last visit,
    the last viral load, or the day the last supply ran out, NULL if there
    never was one; an action is overdue when more than the given number of
    days have passed since.  Undated events and those after the year do not count.
    """
    year, end = profile.year, F.lit(profile.as_of)
    seen = _latest(reg, reg.visit.where(by_year("visitdate", year)), F.col("visitdate"), "visit")
    labs = reg.lab_visits((profile.codes.viral_load,)).where(by_year("startdate", year))
    labs = labs.join(reg.code_list("investigation", "investigationid"), "investigationid", "left_semi")
    tested = _latest(reg, labs, F.col("startdate"), "viral_load")
    runs_out = F.date_add("arvgetdate", supply_days("arvstatusid", profile.codes))
    supplied = _latest(reg, _supplies(reg, profile).where(by_year("arvgetdate", year)), runs_out, "refill")
    people = doctor_names(reg, living_cohort_cascade(reg, profile).select("patientid", "id", "doctorid"))
    for last in (seen, tested, supplied):
        people = people.join(last, "id", "left")
    limits = {"visit": visit_days, "viral_load": viral_load_days, "refill": refill_days}
    actions = [F.struct(F.lit(a).alias("action"), F.col(a).alias("since"), F.lit(days).alias("_days")) for a, days in limits.items()]
    rows = people.select("patientid", "id", "doctorname", F.inline(F.array(*actions)))
    overdue = F.col("since").isNull() | (F.datediff(end, "since") > F.col("_days"))
    return rows.where(overdue).drop("_days")


def treatment_adherence(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """Share of the year's days on which each living treated patient had medication in hand.

    Days count from the patient's first supply, or from 1 January if that is
    earlier.  A supply covers the days from its dispensing on; days covered
    twice count once and nothing is carried forward.
    """
    start, end = F.lit(dt.date(profile.year, 1, 1)), F.lit(profile.as_of)
    per_day = _supplies(reg, profile).where(by_year("arvgetdate", profile.year)).groupBy("patientid", F.col("arvgetdate").alias("day")).agg(
        F.max(F.date_add("arvgetdate", supply_days("arvstatusid", profile.codes) - 1)).alias("last")
    )
    before = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    spans = per_day.join(_ids(reg), "patientid").withColumn("covered_to", F.max("last").over(before))
    new_from = F.greatest("day", start, F.date_add("covered_to", 1))
    spans = spans.withColumn("new_days", F.greatest(F.lit(0), F.datediff(F.least("last", end), new_from) + 1))
    per_id = spans.groupBy("id").agg(F.min("day").alias("first"), F.sum("new_days").cast("int").alias("days_covered"))
    living = living_cohort_cascade(reg, profile).select("id")
    due = (F.datediff(end, F.greatest("first", start)) + 1).cast("int")
    return per_id.join(living, "id", "left_semi").select(
        "id", due.alias("days_due"), "days_covered", (F.col("days_covered") / due).alias("share")
    )


def regimen_switches(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """Changes from one drug regimen to another, per year and pair of regimens.

    A patient's regimen of a day is the lowest code dispensed on it; a switch
    is a day whose regimen differs from the one of the dispensing day before.
    """
    given = _supplies(reg, profile).select("patientid", F.col("arvgetdate").alias("day"), F.col("arvcombinationid").alias("cid"))
    per_patient = dealt_by(given, "patientid", "day").groupBy("patientid", "day").agg(F.min("cid").alias("cid"))
    # Days, regimen changes and counts of one id all come from the same part.
    per_id = dealt_by(dealt_by(per_patient, "patientid").join(_ids(reg), "patientid").select("id", "day", "cid"), "id")
    per_day = per_id.groupBy("id", "day").agg(F.min("cid").alias("to_cid"))
    days = per_day.withColumn("from_cid", F.lag("to_cid").over(Window.partitionBy("id").orderBy("day")))
    pair = ["year", "from_cid", "to_cid"]
    # Per patient first, so that the distinct count needs no second shuffle of all switches.
    per_id = days.where("from_cid <> to_cid").groupBy("id", F.year("day").cast("int").alias("year"), "from_cid", "to_cid").agg(F.count(F.lit(1)).alias("n"))
    counts = per_id.groupBy(*pair).agg(F.sum("n").alias("n_switches"), F.count(F.lit(1)).alias("n_patients"))
    for side in ("from", "to"):
        labels = reg.code_list("codebook", F.col("codeid").alias(f"{side}_cid"), F.col("code").alias(f"{side}_comb"))
        counts = counts.join(labels, f"{side}_cid", "left")
    return counts.select(*pair, "from_comb", "to_comb", "n_switches", "n_patients")


def virological_failure(
    reg: Registry, until: dt.date = dt.date(2023, 12, 31), threshold: int = 1000, settled_days: int = 180, confirm_days: int = 90, codes: Codes = CODES
) -> DataFrame:
    """Runs of high viral loads on treatment, confirmed by a test at least ``confirm_days`` after the first.

    Tests count from ``settled_days`` after the first recorded treatment
    start; a day's highest value is its test.  ``ended`` is the day of the
    next test, which is under the threshold, or NULL.
    """
    labs = reg.lab_visits((codes.viral_load,)).where(F.col("result_num").isNotNull() & (F.col("startdate") <= F.lit(until)))
    per_patient = labs.groupBy("patientid", F.col("startdate").alias("day")).agg(F.max("result_num").alias("value"))
    started = registered_patients(reg).groupBy(F.col("regnum").alias("id")).agg(F.min("arvdate").alias("start"))
    tests = (
        per_patient.join(_ids(reg), "patientid").groupBy("id", "day").agg(F.max("value").alias("value"))
        .join(started, "id").where(F.datediff("day", "start") >= settled_days)
    )
    in_order = Window.partitionBy("id").orderBy("day")
    # The tests under the threshold so far number the runs between them.
    high = F.col("value") >= threshold
    runs = tests.select("id", "day", "value", F.count_if(~high).over(in_order).alias("run"), F.lead("day").over(in_order).alias("next_day")).where(high)
    runs = runs.withColumn("run_start", F.min("day").over(Window.partitionBy("id", "run")))
    late = F.datediff("day", "run_start") >= confirm_days
    return runs.groupBy("id", "run", "run_start").agg(
        F.min(F.when(late, F.col("day"))).alias("confirmed"), F.count(F.lit(1)).alias("n_tests"),
        F.max("value").alias("peak"), F.max_by("next_day", "day").alias("ended"),
    ).where(F.col("confirmed").isNotNull()).drop("run")


def survival_after_diagnosis(reg: Registry, until: dt.date = dt.date(2023, 12, 31), codes: Codes = CODES) -> DataFrame:
    """Kaplan-Meier survival after registration by first CD4: under 200, 200 and over, or unknown.

    Patients are followed to their death or their last visit.  One row per
    day after registration on which patients of the group died.  Patients
    are counted per group and day first, so the windows run over calendar days.
    """
    end = F.lit(until)
    people = registered_patients(reg).where(F.col("regdate") <= end).withColumn("id", F.col("regnum")).join(exclusion_ids(reg), "id", "left_anti")
    people = people.where(F.col("deathdate").isNull() | (F.col("deathdate") >= F.col("regdate")))
    seen = _latest(reg, facts.annual_visits(reg, codes).where(F.col("visitdate") <= end), F.col("visitdate"), "seen")
    died = F.coalesce(F.col("deathdate") <= end, F.lit(False))
    followed = F.when(died, F.datediff("deathdate", "regdate")).otherwise(F.greatest(F.lit(0), F.datediff("seen", "regdate")))
    rows = people.join(seen, "id", "left").join(facts.baseline_cd4(reg, codes=codes), "id", "left")
    per_day = rows.groupBy(F.coalesce(cd4_class("cd4", 200), F.lit("unknown")).alias("cd4_200"), followed.alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(died).alias("deaths")
    )
    group = Window.partitionBy("cd4_200")
    per_day = per_day.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("t")))).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(group.orderBy("t"))
    return per_day.select("cd4_200", "t", "at_risk", "deaths", survival.alias("survival"))


def suppression_by_regimen(reg: Registry, profile: CascadeProfile = CascadeProfile(), longest_supply: int = 180) -> DataFrame:
    """Viral loads per year and per regimen the patient was taking on the day of the test.

    The latest dispensing day up to the test decides.  The patient counts as
    untreated (``cid`` NULL) without one, if it lies more than
    ``longest_supply`` days back, or if treatment was stopped on it.  Results
    of one patient and day are one test with the highest value; the regimen of
    a day is the lowest code dispensed on it.
    """
    codes = profile.codes
    labs = reg.lab_visits((codes.viral_load,)).where("startdate IS NOT NULL AND result_num IS NOT NULL")
    labs = labs.join(reg.code_list("investigation", "investigationid"), "investigationid", "left_semi")
    tests = labs.groupBy("patientid", F.col("startdate").alias("day")).agg(F.max("result_num").alias("result"))
    tests = tests.join(_ids(reg), "patientid").groupBy("id", "day").agg(F.max("result").alias("result"))

    regimens = reg.code_list("codebook", F.col("codeid").alias("arvcombinationid"))
    given = reg.arvpatient.where("arvgetdate IS NOT NULL").join(regimens, "arvcombinationid", "left_semi").select(
        "patientid", F.col("arvgetdate").alias("day"), F.col("arvcombinationid").alias("cid"), in_set("arvstatusid", profile.stop_codes).alias("stopped")
    )
    of_day = F.min("cid").alias("cid"), F.max("stopped").alias("stopped")
    given = dealt_by(given, "patientid", "day").groupBy("patientid", "day").agg(*of_day)
    given = dealt_by(given, "patientid").join(_ids(reg), "patientid").select("id", "day", "cid", "stopped")
    given = dealt_by(given, "id", "day").groupBy("id", "day").agg(*of_day)

    treated = ~F.col("state.stopped") & (F.datediff("day", "state.day") <= longest_supply)
    taken = as_of_join(tests, given, "id", "day").select("id", F.year("day").cast("int").alias("year"), F.when(treated, F.col("state.cid")).alias("cid"), "result")
    # Per patient first, so that counting patients needs no second shuffle of all tests.
    per_id = taken.groupBy("id", "year", "cid").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("result") < 1000).alias("u1000"), F.count_if(F.col("result") < 200).alias("u200")
    )
    counts = per_id.groupBy("year", "cid").agg(
        F.sum("n").alias("n_tests"), F.count(F.lit(1)).alias("n_patients"), F.sum("u1000").alias("und1000"), F.sum("u200").alias("und200")
    )
    labels = reg.code_list("codebook", F.col("codeid").alias("cid"), F.col("code").alias("comb"))
    return counts.join(labels, "cid", "left").select("year", "cid", "comb", "n_tests", "n_patients", "und1000", "und200")
