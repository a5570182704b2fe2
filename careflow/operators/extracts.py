"""Event extracts: visits, lab results, dispensings and screenings per profile.

An extract joins an event table to its patient (and, for labs, through the
visit) and renames columns to the analysis vocabulary, with ``id`` the
registration number.  Distinct extracts collapse exact repeats on their own
column list, which is what defines "one test" or "one visit" for counts.

Aggregations that are insensitive to repeats (latest, earliest, any) use the
``distinct=False`` form, so no extra shuffle is spent on de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.config import CODES, LegacyProfile
from careflow.sources.registry import Registry


def registered_patients(reg: Registry) -> DataFrame:
    """Patients with a registration number."""
    return reg.patient.where(F.col("regnum").isNotNull())


def visit_extract_cascade(reg: Registry, distinct: bool = True) -> DataFrame:
    """Every visit of a known patient; ``id`` may be NULL; no date or status filter."""
    p = reg.patient.select("patientid", F.col("regnum").alias("id"))
    v = reg.visit.select(
        "patientid",
        "visitid",
        F.col("visitdate").alias("vdate"),
        F.col("patstatustid").alias("vstatus"),
        F.col("visitcenterid").alias("vcntr"),
        F.col("tocenterid").alias("tocntr"),
        F.col("patient_weight").alias("pweight"),
        F.col("patient_heigth").alias("pheight"),
        F.col("doctorid").alias("vdoctor"),
    )
    out = v.join(p, "patientid").select("id", "visitid", "vdate", "vstatus", "vcntr", "tocntr", "pweight", "pheight", "vdoctor")
    return out.distinct() if distinct else out


def visit_extract_annual(reg: Registry, distinct: bool = True, codes=CODES) -> DataFrame:
    """Visits of registered patients whose status is known and not "closed"."""
    p = registered_patients(reg).select("patientid", F.col("regnum").alias("id"))
    v = reg.visit.where(F.col("patstatustid").isNotNull() & (F.col("patstatustid") != codes.visit_closed)).select(
        "patientid",
        F.col("visitdate").alias("vdate"),
        F.col("patstatustid").alias("vstatus"),
        F.col("personellid").alias("prs"),
        F.col("createdate").alias("crtdate"),
        F.col("visitcenterid").alias("vcntr"),
    )
    out = v.join(p, "patientid").select("id", "vdate", "vstatus", "prs", "crtdate", "vcntr")
    return out.distinct() if distinct else out


def legacy_patients(reg: Registry, profile: LegacyProfile) -> DataFrame:
    """Registered patients registered before the cut-off."""
    return registered_patients(reg).where(F.col("regdate") < F.lit(profile.cutoff))


def _legacy_extract_patients(reg: Registry, profile: LegacyProfile) -> DataFrame:
    p = legacy_patients(reg, profile)
    if profile.extract_reg_before is not None:
        p = p.where(F.col("regdate") < F.lit(profile.extract_reg_before))
    return p.select("patientid", F.col("regnum").alias("id"))


def visit_extract_legacy(reg: Registry, profile: LegacyProfile = LegacyProfile(), distinct: bool = True) -> DataFrame:
    """Dated statuses of early-registered patients before the legacy visit limit."""
    v = reg.visit.where(F.col("visitdate").isNotNull())
    if profile.extract_date_before is not None:
        v = v.where(F.col("visitdate") < F.lit(profile.extract_date_before))
    v = v.select("patientid", F.col("visitdate").alias("vdate"), F.col("patstatustid").alias("vstatus"))
    out = v.join(_legacy_extract_patients(reg, profile), "patientid").select("id", "vdate", "vstatus")
    return out.distinct() if distinct else out


def _labs_with_patient(labs: DataFrame, patients: DataFrame) -> DataFrame:
    """Attach the patient to lab rows that carry the ``patientid`` of their visit."""
    return labs.join(patients, "patientid")


def lab_extract_cascade(reg: Registry, distinct: bool = True, tests: tuple[int, ...] | None = None) -> DataFrame:
    """Results of all known tests, NULL results included; ``id`` may be NULL.

    ``tests`` restricts the extract to some investigation codes, which is
    pushed to the scan; the default keeps every test.
    """
    labs = reg.lab_visits(tests).select(
        "patientid",
        F.col("startdate").alias("labdate"),
        F.col("result_num").alias("rslt"),
        F.col("result").alias("rslttxt"),
        F.col("investigationid").alias("vid"),
        F.col("centerid").alias("labcenter"),
    )
    inv = reg.code_list("investigation", F.col("investigationid").alias("vid"), F.col("name").alias("vnm"))
    p = reg.patient.select("patientid", F.col("regnum").alias("id"), F.col("pin").alias("pn"))
    out = _labs_with_patient(labs, p).join(inv, "vid").select(
        "id", "pn", "labdate", "rslt", "rslttxt", "vid", "vnm", "labcenter"
    )
    return out.distinct() if distinct else out


def lab_extract_annual(
    reg: Registry, distinct: bool = True, tests: tuple[int, ...] | None = None, codes=CODES
) -> DataFrame:
    """Viral-load and CD4 results with staff and entry time; ``id`` may be NULL.

    The distinct form defines one test: exact repeats collapse while re-entered
    copies with another staff member or entry time stay separate.
    """
    wanted = tests if tests is not None else (codes.viral_load, codes.cd4)
    labs = reg.lab_visits(wanted).where(F.col("result_num").isNotNull()).select(
        "patientid",
        F.col("startdate").alias("labdate"),
        F.col("result_num").alias("rslt"),
        F.col("personellid").alias("prs"),
        F.col("regdate").alias("crtdate"),
        F.col("investigationid").alias("vid"),
    )
    p = reg.patient.select("patientid", F.col("regnum").alias("id"))
    out = _labs_with_patient(labs, p).select("id", "labdate", "rslt", "prs", "crtdate", "vid")
    return out.distinct() if distinct else out


def lab_extract_legacy(reg: Registry, profile: LegacyProfile = LegacyProfile(), distinct: bool = True, codes=CODES) -> DataFrame:
    """Viral-load and CD4 results of early-registered patients before the legacy limit."""
    labs = reg.lab_visits((codes.viral_load, codes.cd4)).where(F.col("result_num").isNotNull())
    if profile.extract_date_before is not None:
        labs = labs.where(F.col("startdate") < F.lit(profile.extract_date_before))
    labs = labs.select(
        "patientid",
        F.col("startdate").alias("labdate"),
        F.col("result_num").alias("rslt"),
        F.col("investigationid").alias("vid"),
    )
    inv = reg.code_list("investigation", F.col("investigationid").alias("vid"))
    out = _labs_with_patient(labs, _legacy_extract_patients(reg, profile)).join(inv, "vid").select(
        "id", "labdate", "rslt", "vid"
    )
    return out.distinct() if distinct else out


def dispensing_extract_cascade(reg: Registry) -> DataFrame:
    """Dispensings of known patients with a known regimen, with its label; repeats kept."""
    code = reg.code_list("codebook", F.col("codeid").alias("cid"), F.col("code").alias("comb"))
    a = reg.arvpatient.select(
        "patientid",
        F.col("arvgetdate").alias("arvgdate"),
        F.col("createdate").alias("arvcrdate"),
        F.col("arvstatusid").alias("arvst"),
        F.col("personellid").alias("prscode"),
        F.col("arvcombinationid").alias("cid"),
        F.col("by_effects").alias("rigi"),
        F.col("docvisittypeid").alias("arvcenter"),
    )
    p = reg.patient.select("patientid", F.col("regnum").alias("id"))
    return (
        a.join(code, "cid")
        .join(p, "patientid")
        .select("id", "comb", "arvgdate", "arvcrdate", "arvst", "prscode", "cid", "rigi", "arvcenter")
    )


def dispensing_extract_annual(reg: Registry) -> DataFrame:
    """Every dispensing of a known patient, keyed by registration number; repeats kept."""
    a = reg.arvpatient.select(
        "patientid",
        F.col("arvgetdate").alias("arvgdate"),
        F.col("createdate").alias("arvcrdate"),
        F.col("personellid").alias("prscode"),
        F.col("arvstatusid").alias("arvst"),
        F.col("arvcombinationid").alias("arvcmbid"),
    )
    p = reg.patient.select("patientid", F.col("regnum").alias("id"))
    return a.join(p, "patientid").select("id", "arvgdate", "arvcrdate", "prscode", "arvst", "arvcmbid")


def screenings(reg: Registry, kind: int | None = None) -> DataFrame:
    """Distinct ``(regnum, scrd, result, vaccinationid)`` of known screening types, unordered.

    ``kind`` restricts to one screening type; by default every type in the
    code book is kept.
    """
    code = reg.code_list("codebook", F.col("codeid").alias("vaccinationid"))
    s = reg.visitscreening
    if kind is not None:
        s = s.where(F.col("vaccinationid") == kind)
    s = s.select("visitid", F.col("screeningdate").alias("scrd"), "result", "vaccinationid")
    v = reg.visit.select("visitid", "patientid")
    p = reg.patient.select("patientid", "regnum")
    return (
        s.join(code, "vaccinationid")
        .join(v, "visitid")
        .join(p, "patientid")
        .select("regnum", "scrd", "result", "vaccinationid")
        .distinct()
    )


def screening_extract(reg: Registry, kind: int = CODES.screening_default) -> DataFrame:
    """Distinct screenings of one type per patient and date, in patient and date order."""
    return screenings(reg, kind).orderBy(F.asc_nulls_last("regnum"), F.asc_nulls_last("scrd"))
