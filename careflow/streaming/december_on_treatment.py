"""December on-treatment patient set, maintained from dispensing entries arriving as a stream.

A dispensing qualifies when it is dated in December of the reporting year and
its status is not a stop code (a NULL status qualifies).  Qualifying entries
are joined to the static patient table and de-duplicated on the registration
number with streaming state, so each patient is emitted once however many
times, and however late, its dispensings arrive.  The file sink together with
the checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from careflow.config import AnnualProfile
from careflow.functions.expressions import between_dates, not_in_set


def on_treatment_updates(dispensings: DataFrame, patient: DataFrame, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """Streaming frame of newly qualifying registration numbers."""
    rows = dispensings.where(between_dates("arvgetdate", *profile.december) & not_in_set("arvstatusid", profile.stop_codes))
    patients = patient.where(F.col("regnum").isNotNull()).select("patientid", F.col("regnum").alias("id"))
    return rows.select("patientid").join(patients, "patientid").select("id").dropDuplicates(["id"])


def start_on_treatment(
    updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    writer = updates.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_on_treatment(spark: SparkSession, sink: str) -> DataFrame:
    """The treated set written so far (each id written once)."""
    return spark.read.parquet(sink).select("id")
