"""Alerts for patients whose medication ran out, kept right while dispensings stream in.

The stream keeps each patient's supplies, one entry per day and length, so its
state is bounded by the calendar however often a dispensing is entered.  There
is no watermark: a refill entered months late still counts.  Every change of a
patient's supplies is stored as a new version (``epochs.write_epochs``).

An alert is due once a gap has lasted ``more_than`` days.  Nothing has to
arrive for this to happen: the day follows from the supplies known by then, so
``alert_log`` can tell from the versions which alerts went out, and which of
them a later entry withdrew.  ``current_gaps`` lists the gaps as known now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.config import CascadeProfile
from careflow.functions.expressions import not_in_set
from careflow.functions.recodes import supply_days

MORE_THAN = 28


def supply_updates(dispensings: DataFrame, patient: DataFrame, regimens: DataFrame, until: dt.date, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """Streaming aggregate of each registration number's supplies up to ``until``, and the day its latest entry was made.

    Counts dated dispensings of a known regimen (``regimens`` has their
    ``codeid``) without a stop code.
    """
    rows = dispensings.where((F.col("arvgetdate") <= F.lit(until)) & not_in_set("arvstatusid", profile.stop_codes))
    rows = rows.join(regimens.select(F.col("codeid").alias("arvcombinationid")), "arvcombinationid")
    people = patient.where("regnum IS NOT NULL").select("patientid", F.col("regnum").alias("id"))
    last = F.date_add("arvgetdate", supply_days("arvstatusid", profile.codes) - 1)
    supply = F.struct(F.col("arvgetdate").alias("day"), last.alias("last"))
    return rows.join(people, "patientid").groupBy("id").agg(F.collect_set(supply).alias("supplies"), F.max("createdate").alias("entered"))


def _deaths(patient: DataFrame) -> DataFrame:
    return patient.where("regnum IS NOT NULL").groupBy(F.col("regnum").alias("id")).agg(F.min("deathdate").alias("died"))


def _gaps(versions: DataFrame, end: Column, keys: list[str]) -> DataFrame:
    """Every gap between supplies and after the last one, up to and including ``end``."""
    per_day = versions.select(*keys, end.alias("end"), F.explode("supplies").alias("s")).groupBy(*keys, "end", F.col("s.day").alias("day")).agg(F.max("s.last").alias("last"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    spans = per_day.withColumns({"covered_to": F.max("last").over(in_order), "next": F.lead("day").over(in_order)})
    run_out, last_day = F.date_add("covered_to", 1), F.least(F.date_sub("next", 1), "end")
    gaps = spans.select(*keys, run_out.alias("run_out"), (F.datediff(last_day, run_out) + 1).alias("days"), F.when(F.col("next") == F.date_add(last_day, 1), F.col("next")).alias("resumed"))
    return gaps.where("days > 0")


def current_gaps(spark: SparkSession, sink: str, patient: DataFrame, until: dt.date, more_than: int = MORE_THAN) -> DataFrame:
    """Gaps of more than ``more_than`` days up to ``until`` or the day before death, from all entries so far."""
    epochs = spark.read.parquet(sink)
    latest = epochs.groupBy("id").agg(F.max_by("supplies", "epoch").alias("supplies")).join(_deaths(patient), "id", "left")
    end = F.least(F.lit(until), F.date_sub("died", 1))
    return _gaps(latest, end, ["id"]).where(F.col("days") > more_than)


def alert_log(spark: SparkSession, sink: str, patient: DataFrame, until: dt.date, more_than: int = MORE_THAN) -> DataFrame:
    """Every alert that went out: ``id``, ``run_out``, the day it was ``issued`` and, if an entry disproved it, the day it was ``withdrawn``.

    An alert goes out when it is due by what was known on that day, or when an
    entry reveals an older gap.  It is withdrawn by the next entry after which
    that gap isn't there or isn't long enough.
    """
    versions = spark.read.parquet(sink).select("id", "epoch", "supplies", "entered").join(_deaths(patient), "id", "left")
    by_epoch = Window.partitionBy("id").orderBy("epoch")
    versions = versions.withColumns({"nth": F.row_number().over(by_epoch), "replaced": F.lead("entered").over(by_epoch)})
    # What a version shows on the last day it holds.
    end = F.least(F.coalesce("replaced", F.lit(until)), F.lit(until), F.date_sub("died", 1))
    shown = _gaps(versions, end, ["id", "nth", "entered", "replaced"]).where(F.col("days") > more_than)
    due = F.greatest(F.date_add("run_out", more_than), "entered")
    # Versions that show the same gap one after another are one alert.
    of_gap = Window.partitionBy("id", "run_out").orderBy("nth")
    shown = shown.withColumn("starts", (F.coalesce(F.lag("nth").over(of_gap), F.lit(-1)) != F.col("nth") - 1).cast("int"))
    alerts = shown.withColumn("alert", F.sum("starts").over(of_gap)).groupBy("id", "run_out", "alert").agg(F.min(due).alias("issued"), F.max_by("replaced", "nth").alias("withdrawn"))
    return alerts.drop("alert")
