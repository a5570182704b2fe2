"""Checks of the source tables: distorting rows, double registrations, roster entries and typed results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import CODES, VIRAL_LOAD_NOT_DETECTED, AnnualProfile, CascadeProfile, Codes, LegacyProfile
from careflow.functions.expressions import ColumnOrName, after_year, by_year, in_year, trimmed, whole_number_text_to_long
from careflow.operators import facts
from careflow.operators.components import components
from careflow.operators.extracts import registered_patients
from careflow.session import dealt_by
from careflow.sources.loaders import exclusion_list_load, roster_load
from careflow.sources.registry import Registry

CHECKS = {
    "patient": ("shared_regnum", "born_late", "died_early"),
    "visit": ("no_patient", "undated", "future"),
    "visitstandard": ("no_visit",),
    "arvpatient": ("no_patient", "no_regimen", "after_death", "repeated"),
}


def _failing(df: DataFrame, table: str, failed: Sequence[Column], content: Sequence[str]) -> DataFrame:
    """(table_name, check_name, row, n_rows) of the failing rows; ``failed`` has the failing rows each row stands for."""
    checks = [F.struct(F.lit(f"{table}.{c}").alias("check_name"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows")) for c, n in zip(CHECKS[table], failed, strict=True)]
    row = F.to_json(F.struct(*content), {"ignoreNullFields": "false"})
    return df.select(F.lit(table).alias("table_name"), row.alias("row"), F.inline(F.array(*checks))).where("n_rows > 0").select("table_name", "check_name", "row", "n_rows")


def distorting_rows(reg: Registry, snapshot_day: dt.date = dt.date(2024, 11, 30)) -> DataFrame:
    """Rows that would distort the reports, once per check they fail, with their content as JSON.

    ``n_rows`` is 1 except for dispensings, where equal rows are one row here
    and ``n_rows`` says how many of them fail.
    """

    def when(condition: Column, n: ColumnOrName = F.lit(1)) -> Column:
        return F.when(condition, n)

    patient, visit, dispensings = reg.patient, reg.visit, reg.arvpatient
    shared = patient.where(F.col("regnum").isNotNull()).groupBy("regnum").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    people = patient.join(shared, "regnum", "left")
    out = _failing(people, "patient", [
        when(F.col("_n").isNotNull()), when(F.col("birthdate") > F.col("regdate")), when(F.col("deathdate") < F.col("regdate")),
    ], patient.columns)

    known = patient.select("patientid", F.col("deathdate").alias("_death"), F.lit(True).alias("_known"))
    out = out.unionByName(_failing(visit.join(known, "patientid", "left"), "visit", [
        when(F.col("_known").isNull()), when(F.col("visitdate").isNull()), when(F.col("visitdate") > F.lit(snapshot_day)),
    ], visit.columns))

    lost = reg.visitstandard.join(visit.select("visitid"), "visitid", "left_anti")
    out = out.unionByName(_failing(lost, "visitstandard", [F.lit(1)], reg.visitstandard.columns))

    regimens = reg.code_list("codebook", F.col("codeid").alias("arvcombinationid"), F.lit(True).alias("_regimen"))
    equal = dealt_by(dispensings, *dispensings.columns).groupBy(*dispensings.columns).agg(F.count(F.lit(1)).alias("_n"))
    equal = equal.join(known, "patientid", "left").join(regimens, "arvcombinationid", "left")
    return out.unionByName(_failing(equal, "arvpatient", [
        when(F.col("_known").isNull(), F.col("_n")), when(F.col("_regimen").isNull(), F.col("_n")),
        when(F.col("arvgetdate") > F.col("_death"), F.col("_n")), F.col("_n") - 1,
    ], dispensings.columns))


def quality_report(reg: Registry, failing: DataFrame) -> DataFrame:
    """Rows checked and rows failed per check; ``failing`` is ``distorting_rows``, best read from where it was stored."""
    totals = None
    for table, checks in CHECKS.items():
        names = F.explode(F.array(*[F.lit(f"{table}.{c}") for c in checks]))
        rows = reg.table(table).agg(F.count(F.lit(1)).alias("n_checked")).select(names.alias("check_name"), "n_checked")
        totals = rows if totals is None else totals.unionByName(rows)
    failed = failing.groupBy("check_name").agg(F.sum("n_rows").alias("n_failed"))
    return totals.join(failed, "check_name", "left").select("check_name", "n_checked", F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"))


def duplicate_patients(reg: Registry) -> DataFrame:
    """Patient rows that share a registration number or a personal code, directly or through other rows.

    Each row is linked to the first patient with the same number or code, so
    links never outnumber rows, whatever many patients share.
    """
    people = reg.patient.select("patientid", F.col("regnum").cast("string").alias("regnum"), trimmed("pin").alias("pin"))
    marks = people.select("patientid", F.explode(F.array(F.struct(F.lit("regnum").alias("kind"), F.col("regnum").alias("mark")), F.struct(F.lit("pin").alias("kind"), F.col("pin").alias("mark")))).alias("m"))
    marks = marks.select("patientid", "m.*").where("mark <> ''")
    first = marks.groupBy("kind", "mark").agg(F.min("patientid").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = marks.join(first, ["kind", "mark"]).select(F.col("patientid").alias("a"), F.col("first").alias("b"))
    groups = components(links).select(F.col("node").alias("patientid"), F.col("component").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("patientid", "group_id", "group_size")


def roster_audit(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """What is wrong with each registration number on the treatment roster, one row per finding.

    Entries that cannot be read as a number are left to ``loaders.roster_rejects``.
    """
    end = F.lit(dt.date(profile.year, 12, 31))
    entries = reg.art_roster.select(whole_number_text_to_long("id").alias("id")).where("id IS NOT NULL")
    entries = entries.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    people = registered_patients(reg)
    dead = people.groupBy(F.col("regnum").alias("id")).agg(F.bool_and(F.coalesce(F.col("deathdate") <= end, F.lit(False))).alias("dead"))
    left = facts.last_visit_annual(reg, profile.visits_until, profile.codes).select("id", (F.col("last_status") == profile.codes.left_country).alias("left"))
    served = reg.arvpatient.where(in_year("arvgetdate", profile.year)).select("patientid").distinct()
    served = served.join(people.select("patientid", F.col("regnum").alias("id")), "patientid").select("id").distinct()
    known = (
        entries.join(dead, "id", "left").join(left, "id", "left")
        .join(exclusion_list_load(reg).withColumn("anonymous", F.lit(True)), "id", "left")
        .join(served.withColumn("served", F.lit(True)), "id", "left")
    )
    findings = {
        "repeated": F.col("n") > 1, "unknown": F.col("dead").isNull(), "anonymous": F.col("anonymous"),
        "dead": F.col("dead"), "left": F.col("left"), "not_dispensed": F.col("served").isNull(),
    }
    return known.select("id", F.explode(F.array_compact(F.array(*[F.when(c, F.lit(f)) for f, c in findings.items()]))).alias("finding"))


def viral_load_text(reg: Registry, codes: Codes = CODES, not_detected: Sequence[str] = VIRAL_LOAD_NOT_DETECTED) -> DataFrame:
    """Viral loads that exist only as typed text, with what the text says.

    ``reading`` is 'number', 'below' (``<40``), 'not_detected' or 'unread'.
    ``und1000`` tells whether the value is under 1000; a value below a limit
    over 1000 leaves that open.
    """
    labs = reg.lab_visits((codes.viral_load,)).where(F.col("result_num").isNull() & F.col("result").isNotNull())
    labs = labs.join(reg.code_list("investigation", "investigationid"), "investigationid", "left_semi")
    people = registered_patients(reg).select("patientid", F.col("regnum").alias("id"))
    rows = labs.join(people, "patientid").select("id", F.col("startdate").alias("labdate"), F.col("result").alias("rslttxt")).distinct()
    number = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?"
    text = F.lower(trimmed("rslttxt"))
    whole, limit = F.regexp_extract(text, f"^({number})$", 1), F.regexp_extract(text, rf"(?U)^<\s*({number})", 1)
    reading = F.when(whole != "", "number").when(limit != "", "below").when(text.isin(*not_detected), "not_detected").otherwise("unread")
    value = F.when(whole != "", whole.try_cast("double")).when(limit != "", limit.try_cast("double")).when(text.isin(*not_detected), F.lit(0.0))
    rows = rows.select("*", reading.alias("reading"), value.alias("value"))
    under = (F.col("value") < 1000) | ((F.col("reading") == "below") & (F.col("value") == 1000))
    return rows.withColumn("und1000", F.when(under, "Und1000").when((F.col("reading") == "number") & (F.col("value") >= 1000), "NonUndVL"))


def _digits_around(digits: Column, at: Column, left_out: int, instead: Column | None = None) -> Column:
    """``digits`` without ``left_out`` of them from position ``at`` (from 1), or with ``instead`` in their place."""
    parts = [F.substring(digits, F.lit(1), at - 1), *([] if instead is None else [instead]), F.substring(digits, at + left_out, F.length(digits))]
    return F.concat(*parts)


def _at_each(digits: Column, last: Column, text: Callable[[Column], Column]) -> Column:
    """``text`` for every position from 1 to ``last``; none if that is 0."""
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), text)).otherwise(F.array().cast("array<string>"))


def one_slip_apart(typed: DataFrame, meant: DataFrame) -> DataFrame:
    """Pairs of numbers (``typed``, ``meant``) that one slip of the hand explains, with the ``slip``.

    Both frames have a column ``id``.  Numbers are compared as digits: one is
    replaced, left out or added, or two neighbours are swapped.  Each number is
    filed under the texts that a slip of a kind leaves of it, so pairs meet by
    equality and numbers without a near one meet nobody.
    """

    def filed(ids: DataFrame, name: str, forms: Callable[[Column], dict[str, Column]]) -> DataFrame:
        d = F.col("id").cast("string")
        kinds = F.array(*[F.struct(F.lit(slip).alias("slip"), texts.alias("texts")) for slip, texts in forms(d).items()])
        rows = ids.where("id >= 0").select(F.col("id").alias(name), F.inline(kinds))
        return rows.select(name, "slip", F.explode("texts").alias("text")).distinct()

    def one_masked(d: Column) -> Column:
        return _at_each(d, F.length(d), lambda i: _digits_around(d, i, 1, F.lit("?")))

    def one_less(d: Column) -> Column:
        return _at_each(d, F.length(d), lambda i: _digits_around(d, i, 1))

    def two_swapped(d: Column) -> Column:
        return _at_each(d, F.length(d) - 1, lambda i: _digits_around(d, i, 2, F.reverse(F.substring(d, i, F.lit(2)))))

    wrong = filed(typed, "typed", lambda d: {"replaced": one_masked(d), "left_out": F.array(d), "added": one_less(d), "swapped": two_swapped(d)})
    right = filed(meant, "meant", lambda d: {"replaced": one_masked(d), "left_out": one_less(d), "added": F.array(d), "swapped": F.array(d)})
    return wrong.join(right, ["slip", "text"]).where("typed <> meant").select("typed", "meant", "slip").distinct()


def roster_corrections(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Likely typing errors in the treatment roster: each wrong number with the patients it may stand for.

    A number is wrong if nobody with it was dispensed anything in the year; it
    may stand for a patient on treatment whom the roster lacks.  ``candidates``
    counts these patients; with one, the correction is likely.
    """
    roster = roster_load(reg).select("id")
    served = reg.arvpatient.where(in_year("arvgetdate", profile.year)).select("patientid").distinct()
    served = served.join(registered_patients(reg).select("patientid", F.col("regnum").alias("id")), "patientid")
    missing = facts.on_treatment_annual(reg, profile).join(roster, "id", "left_anti")
    pairs = one_slip_apart(roster.join(served, "id", "left_anti"), missing)
    of_number = Window.partitionBy("typed")
    return pairs.select(F.col("typed").alias("roster_id"), F.col("meant").alias("id"), "slip", F.count(F.lit(1)).over(of_number).alias("candidates"))


def report_differences(reg: Registry, cascade: CascadeProfile = CascadeProfile(), annual: AnnualProfile = AnnualProfile(), legacy: LegacyProfile = LegacyProfile()) -> DataFrame:
    """Why patients counted as living with a diagnosis by one report are missing from another, one row per reason."""
    people = registered_patients(reg).withColumn("id", F.col("regnum")).join(exclusion_list_load(reg), "id", "left_anti")

    def left(last_visit: DataFrame, name: str, code: int) -> DataFrame:
        return last_visit.where(F.col("last_status") == code).select("id", F.lit(True).alias(name))

    people = (
        people.join(left(facts.last_visit_cascade(reg, cascade.visits_until), "left_cascade", cascade.codes.left_country), "id", "left")
        .join(left(facts.last_visit_annual(reg, annual.visits_until, annual.codes), "left_annual", annual.codes.left_country), "id", "left")
        .join(facts.emigrated_before_cutoff(reg, legacy).select("id", F.lit(True).alias("left_legacy")), "id", "left")
    )
    fails = {
        name: {"registration": ~by_year("regdate", profile.year), "death": ~after_year("deathdate", profile.year), "emigration": F.col(f"left_{name}")}
        for name, profile in (("cascade", cascade), ("annual", annual))
    }
    fails["legacy"] = {
        "registration": F.col("regdate") >= F.lit(legacy.cutoff), "death": F.col("deathfixdate") <= F.lit(legacy.cutoff), "emigration": F.col("left_legacy"),
    }
    for reasons in fails.values():
        reasons["registration"] = F.col("regdate").isNull() | reasons["registration"]
    listed = [F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for reason, failed in reasons.items()])).alias("reasons") for reasons in fails.values()]
    reports = F.array(*[F.struct(F.lit(name).alias("report"), reasons) for name, reasons in zip(fails, listed)])
    judged = people.select("patientid", reports.alias("reports")).where(F.exists("reports", lambda r: F.size(r["reasons"]) == 0))
    return judged.select("patientid", F.inline("reports")).select("patientid", "report", F.explode("reasons").alias("reason"))


def merged_patients(reg: Registry, moved: DataFrame) -> DataFrame:
    """The patient table with one record per person, and ``n_merged``, the rows behind it.

    ``moved`` (patientid, merged_id) names the record of every patient row that
    has duplicates.  Each value is that of the first row, by registration date
    and number, that has one.
    """
    own = F.coalesce("merged_id", "patientid")
    rows = reg.patient.join(moved, "patientid", "left").withColumn("_order", F.struct(F.col("regdate").isNull(), "regdate", "patientid"))
    values = [c for c in reg.patient.columns if c != "patientid"]
    single = rows.where("merged_id IS NULL").select("patientid", *values, F.lit(1).cast("bigint").alias("n_merged"))
    merged = rows.where("merged_id IS NOT NULL").groupBy(own.alias("patientid")).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in values], F.count(F.lit(1)).alias("n_merged")
    )
    return single.unionByName(merged)


def handed_over(events: DataFrame, moved: DataFrame) -> DataFrame:
    """``events`` with the ``patientid`` of the merged record; all else, unknown patients included, stays."""
    joined = events.join(moved, "patientid", "left")
    return joined.select(*[F.coalesce("merged_id", "patientid").alias(c) if c == "patientid" else c for c in events.columns])


def merge_duplicates(reg: Registry, out_path: str) -> DataFrame:
    """Writes patients, visits and dispensings with one record per person below ``out_path``, and returns these records with their events counted.

    ``moved`` there lists old and new number of every merged row.
    """
    spark, base = reg.spark, out_path.rstrip("/")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    moved = stored(duplicate_patients(reg).select("patientid", F.col("group_id").alias("merged_id")), "moved")
    people = merged_patients(reg, moved)
    stored(people.drop("n_merged"), "patient")
    for table, name in (("visit", "n_visits"), ("arvpatient", "n_dispensings")):
        events = stored(handed_over(reg.table(table), moved), table)
        people = people.join(events.groupBy("patientid").agg(F.count(F.lit(1)).alias(name)), "patientid", "left")
    return people.fillna(0, ["n_visits", "n_dispensings"])
