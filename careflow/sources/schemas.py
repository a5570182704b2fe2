"""Declared schemas of the registry source tables.

Sources are cast to these types once, on load.  Columns beyond the declared
ones pass through unchanged.  Entry times (``visit.createdate``,
``visitstandard.regdate``) keep their time of day because they take part in
the de-duplication of extracts.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "patient": T.StructType(
        [
            T.StructField("patientid", T.LongType()),
            T.StructField("regnum", T.LongType()),
            T.StructField("pin", T.StringType()),
            T.StructField("genderid", T.IntegerType()),
            T.StructField("birthdate", T.DateType()),
            T.StructField("regdate", T.DateType()),
            T.StructField("deathdate", T.DateType()),
            T.StructField("deathfixdate", T.DateType()),
            T.StructField("arvdate", T.DateType()),
            T.StructField("transferid", T.IntegerType()),
            T.StructField("doctorid", T.LongType()),
            T.StructField("regionid", T.IntegerType()),
            T.StructField("citizenshipid", T.IntegerType()),
        ]
    ),
    "visit": T.StructType(
        [
            T.StructField("visitid", T.LongType()),
            T.StructField("patientid", T.LongType()),
            T.StructField("visitdate", T.DateType()),
            T.StructField("patstatustid", T.IntegerType()),
            T.StructField("visitcenterid", T.IntegerType()),
            T.StructField("tocenterid", T.IntegerType()),
            T.StructField("patient_weight", T.DoubleType()),
            T.StructField("patient_heigth", T.DoubleType()),
            T.StructField("doctorid", T.LongType()),
            T.StructField("personellid", T.LongType()),
            T.StructField("createdate", TS),
        ]
    ),
    "visitstandard": T.StructType(
        [
            T.StructField("visitid", T.LongType()),
            T.StructField("startdate", T.DateType()),
            T.StructField("investigationid", T.IntegerType()),
            T.StructField("result_num", T.DoubleType()),
            T.StructField("result", T.StringType()),
            T.StructField("centerid", T.IntegerType()),
            T.StructField("personellid", T.LongType()),
            T.StructField("regdate", TS),
        ]
    ),
    "arvpatient": T.StructType(
        [
            T.StructField("patientid", T.LongType()),
            T.StructField("arvgetdate", T.DateType()),
            T.StructField("arvstatusid", T.IntegerType()),
            T.StructField("arvcombinationid", T.IntegerType()),
            T.StructField("createdate", T.DateType()),
            T.StructField("personellid", T.LongType()),
            T.StructField("by_effects", T.IntegerType()),
            T.StructField("docvisittypeid", T.IntegerType()),
        ]
    ),
    "visitscreening": T.StructType(
        [
            T.StructField("visitid", T.LongType()),
            T.StructField("screeningdate", T.DateType()),
            T.StructField("vaccinationid", T.IntegerType()),
            T.StructField("result", T.StringType()),
        ]
    ),
    "personell": T.StructType(
        [
            T.StructField("personellid", T.LongType()),
            T.StructField("fname", T.StringType()),
            T.StructField("lname", T.StringType()),
        ]
    ),
    "codebook": T.StructType([T.StructField("codeid", T.IntegerType()), T.StructField("code", T.StringType())]),
    "investigation": T.StructType(
        [T.StructField("investigationid", T.IntegerType()), T.StructField("name", T.StringType())]
    ),
    "anonymous_ids": T.StructType([T.StructField("id", T.LongType())]),
    "art_roster": T.StructType([T.StructField("id", T.StringType()), T.StructField("arv2020", T.StringType())]),
}

# Columns whose NULL means a row cannot be linked to the rest of the registry.
LINK_COLUMNS: dict[str, tuple[str, ...]] = {
    "patient": ("patientid",),
    "visit": ("patientid", "visitid"),
    "arvpatient": ("patientid",),
    "visitstandard": ("visitid",),
    "visitscreening": ("visitid",),
    "personell": ("personellid",),
    "codebook": ("codeid",),
    "investigation": ("investigationid",),
}

# Registry tables that are fixed code lists and never grow with the registry.
DIMENSIONS = ("personell", "codebook", "investigation")
