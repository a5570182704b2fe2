"""Per-patient facts reduced from event histories.

Every fact returns one row per registration number (``id``).  Events are
reduced per ``patientid`` first: the partial aggregate runs map-side, so a
patient holding a large share of all rows collapses to one row per task
before any shuffle, and the reduced rows arrive already partitioned by
``patientid`` for the join to ``patient``.  A second, small reduction merges
patients that share a registration number.  Picks of "the last row" use a
struct ordering key (see ``last_order_key``) so every value comes from the
same row and ties are broken by value, never by input order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.config import CODES, AnnualProfile, CascadeProfile, Codes, LegacyProfile
from careflow.functions.expressions import between_dates, in_set, in_year, last_order_key, not_in_set
from careflow.functions.recodes import sex as loose_sex
from careflow.functions.recodes import supply_class, vl_present, vl_under, vl_under_flag
from careflow.operators.extracts import _legacy_extract_patients, legacy_patients, registered_patients
from careflow.sources.registry import Registry


def _to_id(per_patient: DataFrame, patients: DataFrame, merge: list[Column]) -> DataFrame:
    """Join per-patient partial results to registration numbers and merge them.

    ``patients`` holds ``patientid`` and ``id``; ``merge`` are aggregate
    expressions over the partial columns, associative with the first level.
    """
    return per_patient.join(patients, "patientid").groupBy("id").agg(*merge)


def _patient_ids(reg: Registry) -> DataFrame:
    return registered_patients(reg).select("patientid", F.col("regnum").alias("id"))


def _lab_rows(reg: Registry, test: int, where: Column | None = None) -> DataFrame:
    """Lab rows of one test code, matching ``where``, with the patient of their visit."""
    rows = reg.lab_visits((test,))
    return rows if where is None else rows.where(where)


# --- visits -----------------------------------------------------------------


def _until(visits: DataFrame, as_of: dt.date | None) -> DataFrame:
    """The visits dated up to ``as_of``; all of them, undated ones too, without it."""
    return visits if as_of is None else visits.where(F.col("visitdate") <= F.lit(as_of))


def _last_visit(reg: Registry, visits: DataFrame) -> DataFrame:
    """Latest date (voided by any undated visit) and status of the last visit."""
    key = last_order_key(("visitdate", True), ("patstatustid", True))
    per_patient = visits.groupBy("patientid").agg(
        F.max(key).alias("k"),
        F.max("visitdate").alias("d"),
        F.max(F.col("visitdate").isNull().cast("int")).alias("u"),
    )
    merged = _to_id(per_patient, _patient_ids(reg), [F.max("k").alias("k"), F.max("d").alias("d"), F.max("u").alias("u")])
    return merged.select(
        "id",
        F.when(F.col("u") == 0, F.col("d")).alias("last_vdate"),
        F.col("k.v1").alias("last_status"),
    )


def last_visit_cascade(reg: Registry, as_of: dt.date | None = None) -> DataFrame:
    """Last visit over all visits; a NULL status or an undated visit wins the pick.

    With ``as_of`` only visits dated up to that day count, so visits entered
    for later days leave a past report as it was.
    """
    return _last_visit(reg, _until(reg.visit, as_of).select("patientid", "visitdate", "patstatustid"))


def annual_visits(reg: Registry, codes: Codes = CODES) -> DataFrame:
    """Visits of the annual profile: status known and not "closed"."""
    return reg.visit.where(
        F.col("patstatustid").isNotNull() & (F.col("patstatustid") != codes.visit_closed)
    ).select("patientid", "visitdate", "patstatustid")


def last_visit_annual(reg: Registry, as_of: dt.date | None = None, codes: Codes = CODES) -> DataFrame:
    """Last visit from the annual visit extract; ``as_of`` as in ``last_visit_cascade``."""
    return _last_visit(reg, _until(annual_visits(reg, codes), as_of))


def first_visit(reg: Registry, codes: Codes = CODES) -> DataFrame:
    """First annual visit; the lowest status wins a same-day tie, undated rows come last."""
    key = last_order_key(("visitdate", True), ("patstatustid", False))
    per_patient = annual_visits(reg, codes).groupBy("patientid").agg(F.min(key).alias("k"))
    merged = _to_id(per_patient, _patient_ids(reg), [F.min("k").alias("k")])
    return merged.select("id", F.col("k.v0").alias("first_vdate"), F.col("k.v1").alias("first_status"))


def annual_visit_span(reg: Registry, as_of: dt.date | None = None, codes: Codes = CODES) -> DataFrame:
    """``last_visit_annual`` and ``first_visit`` from one pass over the annual visits.

    Columns ``id, last_vdate, last_status, first_vdate, first_status`` and
    ``has_last`` (false if ``as_of`` leaves no visit); the
    picks are those of the two facts; ``as_of`` bounds the last visit only.  A report that needs both reads and
    shuffles the visit table once instead of twice.
    """
    last_key = last_order_key(("visitdate", True), ("patstatustid", True))
    first_key = last_order_key(("visitdate", True), ("patstatustid", False))
    counted = F.lit(True) if as_of is None else F.col("visitdate") <= F.lit(as_of)
    per_patient = annual_visits(reg, codes).groupBy("patientid").agg(
        F.max(F.when(counted, last_key)).alias("k"),
        F.max(F.when(counted, F.col("visitdate"))).alias("d"),
        F.max(F.when(counted, F.col("visitdate").isNull().cast("int"))).alias("u"),
        F.min(first_key).alias("f"),
    )
    merge = [F.max("k").alias("k"), F.max("d").alias("d"), F.max("u").alias("u"), F.min("f").alias("f")]
    merged = _to_id(per_patient, _patient_ids(reg), merge)
    return merged.select(
        "id",
        F.when(F.col("u") == 0, F.col("d")).alias("last_vdate"),
        F.col("k.v1").alias("last_status"),
        F.col("f.v0").alias("first_vdate"),
        F.col("f.v1").alias("first_status"),
        F.col("u").isNotNull().alias("has_last"),
    )


def _legacy_visits(reg: Registry, profile: LegacyProfile) -> DataFrame:
    v = reg.visit.where(F.col("visitdate") < F.lit(profile.cutoff))
    if profile.extract_date_before is not None:
        v = v.where(F.col("visitdate") < F.lit(profile.extract_date_before))
    return v.select("patientid", "visitdate", "patstatustid")


def seen_before_cutoff(reg: Registry, profile: LegacyProfile = LegacyProfile()) -> DataFrame:
    """Patients with any legacy-extract visit strictly before the cut-off."""
    seen = _legacy_visits(reg, profile).select("patientid").distinct()
    return (
        seen.join(_legacy_extract_patients(reg, profile), "patientid")
        .select("id")
        .distinct()
        .withColumn("vst", F.lit("vy"))
    )


def emigrated_before_cutoff(reg: Registry, profile: LegacyProfile = LegacyProfile()) -> DataFrame:
    """Patients whose last visit before the cut-off records that they left the country."""
    key = last_order_key(("visitdate", False), ("patstatustid", True))
    per_patient = _legacy_visits(reg, profile).groupBy("patientid").agg(F.max(key).alias("k"))
    last = _to_id(per_patient, _legacy_extract_patients(reg, profile), [F.max("k").alias("k")])
    left = last.where(F.col("k.v1") == profile.codes.left_country).select(
        "id", F.year("k.v0").cast("int").alias("last_year")
    )
    # Sex of the registration number; among patients sharing it, the lowest patientid.
    sexes = (
        legacy_patients(reg, profile)
        .groupBy(F.col("regnum").alias("id"))
        .agg(F.min_by(loose_sex("genderid", profile.codes), F.col("patientid")).alias("sex"))
    )
    return left.join(sexes, "id", "left").select("id", "last_year", "sex")


# --- dispensings -------------------------------------------------------------


def _december_dispensings(reg: Registry, december: tuple[dt.date, dt.date], stop_codes, known_regimen: bool) -> DataFrame:
    a = reg.arvpatient.where(between_dates("arvgetdate", *december) & not_in_set("arvstatusid", stop_codes))
    if known_regimen:
        codes = reg.code_list("codebook", F.col("codeid").alias("arvcombinationid"))
        a = a.join(codes, "arvcombinationid", "left_semi")
    return a


def on_treatment(reg: Registry, profile: AnnualProfile | CascadeProfile) -> DataFrame:
    """Patients with any December dispensing whose status is not a stop code (NULL counts)."""
    cascade = isinstance(profile, CascadeProfile)
    rows = _december_dispensings(reg, profile.december, profile.stop_codes, known_regimen=cascade)
    treated = rows.select("patientid").distinct()
    return treated.join(_patient_ids(reg), "patientid").select("id").distinct()


def on_treatment_by_year(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """(id, year) of everyone ``on_treatment_cascade`` would find in the December of each year."""
    codes = reg.code_list("codebook", F.col("codeid").alias("arvcombinationid"))
    rows = reg.arvpatient.where((F.month("arvgetdate") == 12) & not_in_set("arvstatusid", profile.stop_codes))
    treated = rows.join(codes, "arvcombinationid", "left_semi").select("patientid", F.year("arvgetdate").alias("year")).distinct()
    return treated.join(_patient_ids(reg), "patientid").select("id", "year").distinct()


def on_treatment_annual(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    return on_treatment(reg, profile)


def on_treatment_cascade(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    return on_treatment(reg, profile)


def supply_length(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Supply class of the last qualifying December dispensing (NULL status wins a tie)."""
    key = last_order_key(("arvgetdate", False), ("arvstatusid", True))
    rows = _december_dispensings(reg, profile.december, profile.stop_codes, known_regimen=False)
    per_patient = rows.groupBy("patientid").agg(F.max(key).alias("k"))
    last = _to_id(per_patient, _patient_ids(reg), [F.max("k").alias("k")])
    return last.select("id", F.col("k.v0").alias("arvgdate"), supply_class(F.col("k.v1"), profile.codes).alias("supply"))


def start_restart(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Lowest and highest start-type status per patient in the reporting year."""
    c = profile.codes
    rows = reg.arvpatient.where(
        in_year("arvgetdate", profile.year) & in_set("arvstatusid", (c.arv_start, c.arv_restart))
    )
    per_patient = rows.groupBy("patientid").agg(F.min("arvstatusid").alias("lo"), F.max("arvstatusid").alias("hi"))
    return _to_id(per_patient, _patient_ids(reg), [F.min("lo").alias("arvfst"), F.max("hi").alias("rearvt")])


# --- labs --------------------------------------------------------------------


def latest_vl(reg: Registry, codes: Codes = CODES, as_of: dt.date | None = None) -> DataFrame:
    """Latest viral load over all dates: an undated row wins, then the highest same-day result.

    ``as_of`` optionally bounds the dates, for reproducing a past report.
    """
    where = F.col("result_num").isNotNull()
    if as_of is not None:
        where = where & (F.col("startdate") <= F.lit(as_of))
    key = last_order_key(("startdate", True), ("result_num", False))
    per_patient = _lab_rows(reg, codes.viral_load, where).groupBy("patientid").agg(F.max(key).alias("k"))
    last = _to_id(per_patient, _patient_ids(reg), [F.max("k").alias("k")])
    return last.select("id", F.col("k.v0").alias("vl_date"), F.col("k.v1").alias("vl_result"))


def _last_vl_in_window(reg: Registry, start: dt.date, end: dt.date, patients: DataFrame, extra: Column | None = None, codes: Codes = CODES) -> DataFrame:
    """Last viral load dated in ``[start, end]``; a same-day NULL result beats any value."""
    where = between_dates("startdate", start, end)
    if extra is not None:
        where = where & extra
    key = last_order_key(("startdate", False), ("result_num", True))
    rows = _lab_rows(reg, codes.viral_load, where)
    inv = reg.code_list("investigation", "investigationid")
    rows = rows.join(inv, "investigationid", "left_semi")
    per_patient = rows.groupBy("patientid").agg(F.max(key).alias("k"))
    last = _to_id(per_patient, patients, [F.max("k").alias("k")])
    return last.select("id", F.col("k.v0").alias("vl_date"), F.col("k.v1").alias("vl_result"))


def latest_vl_in_year(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """Last viral load of the reporting year with its suppression classes (cascade profile)."""
    start, end = profile.vl_window
    pids = reg.patient.where(F.col("regnum").isNotNull()).select("patientid", F.col("regnum").alias("id"))
    last = _last_vl_in_window(reg, start, end, pids, codes=profile.codes)
    return last.select(
        "id",
        "vl_date",
        "vl_result",
        vl_present("vl_result").alias("vl_present"),
        vl_under("vl_result", 1000, "Und1000").alias("und1000"),
        vl_under("vl_result", 200, "Und200").alias("und200"),
    )


def last_vl_per_year(reg: Registry, codes: Codes = CODES) -> DataFrame:
    """Each registered patient's last viral load of every calendar year in which one is dated.

    The pick is that of ``latest_vl_in_year`` (a same-day NULL result beats
    any value), for all years at once.  Lab rows are reduced per
    ``(patientid, year)`` before they meet the patient table, so a patient
    with very many tests is combined map-side.
    """
    key = last_order_key(("startdate", False), ("result_num", True))
    rows = _lab_rows(reg, codes.viral_load, F.col("startdate").isNotNull())
    rows = rows.join(reg.code_list("investigation", "investigationid"), "investigationid", "left_semi")
    per_patient = rows.groupBy("patientid", F.year("startdate").cast("int").alias("vl_year")).agg(F.max(key).alias("k"))
    pids = reg.patient.where(F.col("regnum").isNotNull()).select("patientid", F.col("regnum").alias("id"))
    last = per_patient.join(pids, "patientid").groupBy("id", "vl_year").agg(F.max("k").alias("k"))
    return last.select("id", "vl_year", F.col("k.v0").alias("vl_date"), F.col("k.v1").alias("vl_result"))


def latest_vl_legacy(reg: Registry, profile: LegacyProfile = LegacyProfile()) -> DataFrame:
    """Last legacy viral load dated from ``vl_from`` to the cut-off, with 1/0 suppression flags."""
    extra = F.col("result_num").isNotNull()
    if profile.extract_date_before is not None:
        extra = extra & (F.col("startdate") < F.lit(profile.extract_date_before))
    last = _last_vl_in_window(reg, profile.vl_from, profile.cutoff, _legacy_extract_patients(reg, profile), extra, profile.codes)
    return last.select(
        "id",
        "vl_date",
        "vl_result",
        vl_under_flag("vl_result", 1000).alias("und1000"),
        vl_under_flag("vl_result", 200).alias("und200"),
    )


def repeat_vl_tested(reg: Registry, min_tests: int = 2, codes: Codes = CODES) -> DataFrame:
    """Patients with at least ``min_tests`` distinct viral-load tests ever.

    A test is a distinct row of the annual lab extract, so exact repeats count
    once and re-entered copies with another staff member or entry time count
    again.
    """
    rows = _lab_rows(reg, codes.viral_load, F.col("result_num").isNotNull())
    tests = rows.join(_patient_ids(reg), "patientid").select(
        "id", "startdate", "result_num", "personellid", "regdate"
    ).distinct()
    return tests.groupBy("id").agg(F.count(F.lit(1)).alias("n_tests")).where(F.col("n_tests") >= min_tests)


def baseline_cd4(reg: Registry, year: int | None = None, codes: Codes = CODES) -> DataFrame:
    """Earliest CD4 (lowest value on a same-day tie); optionally only within ``year``.

    Undated rows are used only when a patient has no dated CD4.
    """
    where = F.col("result_num").isNotNull()
    if year is not None:
        where = where & in_year("startdate", year)
    key = last_order_key(("startdate", True), ("result_num", False))
    per_patient = _lab_rows(reg, codes.cd4, where).groupBy("patientid").agg(F.min(key).alias("k"))
    first = _to_id(per_patient, _patient_ids(reg), [F.min("k").alias("k")])
    return first.select("id", F.col("k.v0").alias("cd4_date"), F.col("k.v1").alias("cd4"))


def cd4_in_year(reg: Registry, year: int = 2023, codes: Codes = CODES) -> DataFrame:
    """Latest CD4 date and highest CD4 value in ``year``, taken independently."""
    where = F.col("result_num").isNotNull() & in_year("startdate", year)
    per_patient = _lab_rows(reg, codes.cd4, where).groupBy("patientid").agg(
        F.max("startdate").alias("d"), F.max("result_num").alias("r")
    )
    return _to_id(per_patient, _patient_ids(reg), [F.max("d").alias("cd4_date"), F.max("r").alias("cd4_max")])
