"""Groups of patients by month, stored as bitmaps that answer how many any two share.

A bitmap holds one bit for each registration number, 4 KB for every 32,768
numbers.  Once stored, groups are compared, or put together over several
months, without going back to the events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.config import CascadeProfile
from careflow.functions.expressions import not_in_set
from careflow.operators.extracts import registered_patients
from careflow.session import dealt_by
from careflow.sources.registry import Registry

GROUPS = ("cd4_tested", "seen", "suppressed", "treated", "vl_tested")


def monthly_members(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """(month, group, id): who was seen, treated, tested and suppressed in each calendar month; rows may repeat."""
    c = profile.codes

    def in_month(events: DataFrame, day: str, *groups: tuple) -> DataFrame:
        which = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in groups]))
        return events.where(F.col(day).isNotNull()).select("patientid", F.trunc(day, "month").alias("month"), F.explode(which).alias("group"))

    given = reg.arvpatient.where(not_in_set("arvstatusid", profile.stop_codes))
    given = given.join(reg.code_list("codebook", F.col("codeid").alias("arvcombinationid")), "arvcombinationid", "left_semi")
    labs = reg.lab_visits((c.viral_load, c.cd4)).join(reg.code_list("investigation", "investigationid"), "investigationid", "left_semi")
    viral_load = F.col("investigationid") == c.viral_load
    events = in_month(reg.visit, "visitdate", ("seen", F.lit(True))).unionByName(in_month(given, "arvgetdate", ("treated", F.lit(True)))).unionByName(
        in_month(labs, "startdate", ("vl_tested", viral_load), ("suppressed", viral_load & (F.col("result_num") < profile.suppression_threshold)), ("cd4_tested", F.col("investigationid") == c.cd4))
    )
    # One row per patient first, so that a patient with very many events is one row per month before the join.
    events = dealt_by(events, "patientid", "month", "group").distinct()
    return dealt_by(events, "patientid").join(registered_patients(reg).select("patientid", F.col("regnum").alias("id")), "patientid").select("month", "group", "id")


def as_bitmaps(members: DataFrame) -> DataFrame:
    """(month, group, bucket, bits) of groups given as (month, group, id)."""
    places = members.select("month", "group", F.bitmap_bucket_number("id").alias("bucket"), F.bitmap_bit_position("id").alias("place"))
    # The members of a bitmap meet as numbers: unfinished bitmaps would be far larger.
    return dealt_by(places, "month", "group", "bucket").groupBy("month", "group", "bucket").agg(F.bitmap_construct_agg("place").alias("bits"))


def over_span(bitmaps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The groups of all months from ``first`` to ``last`` as those of one month, ``first``."""
    months = bitmaps.where(F.col("month").between(F.lit(first), F.lit(last)))
    return months.groupBy("group", "bucket").agg(F.bitmap_or_agg("bits").alias("bits")).withColumn("month", F.lit(first))


def overlap(bitmaps: DataFrame, groups: tuple[str, ...] = GROUPS) -> DataFrame:
    """Members of every two of ``groups`` and of both, for each month in which one of the two has any."""
    others = F.array_except(F.array(*map(F.lit, groups)), F.array("group"))
    sides = bitmaps.where(F.col("group").isin(*groups)).select("*", F.explode(others).alias("other"))
    sides = sides.select("month", "bucket", "bits", F.least("group", "other").alias("group_a"), F.greatest("group", "other").alias("group_b"), (F.col("group") < F.col("other")).alias("is_a"))
    n = F.bitmap_count("bits")
    parts = sides.groupBy("month", "group_a", "group_b", "bucket").agg(
        F.sum(F.when(F.col("is_a"), n)).alias("a"), F.sum(F.when(~F.col("is_a"), n)).alias("b"), F.bitmap_and_agg("bits").alias("both")
    )
    both = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.bitmap_count("both"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    return parts.groupBy("month", "group_a", "group_b").agg(total(F.col("a"), "n_a"), total(F.col("b"), "n_b"), total(both, "n_both"))
