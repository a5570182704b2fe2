"""Latest viral load per patient, maintained from lab entries arriving as a stream.

Lab entries are joined to the static visit and patient tables and reduced
with a stateful streaming aggregation keyed by registration number.  The
aggregate is a maximum of the ordering key used by the batch ``latest_vl``
fact, so the state after any set of entries equals the batch result over the
same entries, whatever order or repetition they arrived in.  There is no
watermark: entries recorded long after their sample date still update the
result; the state holds one small row per patient.

``epochs.write_epochs`` stores the updates; ``read_latest_vl`` folds the epochs
into the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.config import CODES, Codes
from careflow.functions.expressions import last_order_key


def latest_vl_updates(lab_entries: DataFrame, visit: DataFrame, patient: DataFrame, codes: Codes = CODES) -> DataFrame:
    """Streaming aggregate ``(id, k)`` where ``k`` orders a patient's viral loads (latest last)."""
    rows = lab_entries.where((F.col("investigationid") == codes.viral_load) & F.col("result_num").isNotNull()).select(
        "visitid", "startdate", "result_num"
    )
    visits = visit.select("visitid", "patientid")
    patients = patient.where(F.col("regnum").isNotNull()).select("patientid", F.col("regnum").alias("id"))
    joined = rows.join(visits, "visitid").join(patients, "patientid")
    key = last_order_key(("startdate", True), ("result_num", False))
    return joined.groupBy("id").agg(F.max(key).alias("k"))


def read_latest_vl(spark: SparkSession, sink: str) -> DataFrame:
    """Current latest viral load per patient from the written epochs."""
    epochs = spark.read.parquet(sink)
    latest = epochs.groupBy("id").agg(F.max("k").alias("k"))
    return latest.select("id", F.col("k.v0").alias("vl_date"), F.col("k.v1").alias("vl_result"))
