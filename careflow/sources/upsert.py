"""Keyed upserts into a stored table that follow the latest source and survive restarts.

Each run compares its rows with the stored table and writes those that are new
or changed into a folder of its own, in partitions by month of entry.  The run
counts once its record is written, which happens only after the write has
succeeded; a stopped run leaves no trace in the table.  The current table is,
per key, the row with the latest order value and, among equals, of the latest
run.  Repeating a run finds nothing to write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

UNDATED = 0


def month_label(ts: Column) -> Column:
    """Batch label ``yyyymm`` of a date or timestamp; 0 for NULL."""
    return F.coalesce((F.year(ts) * 100 + F.month(ts)).cast("int"), F.lit(UNDATED))


@dataclass
class KeyedStore:
    """A stored table keyed on ``key``; among rows of a key the latest ``order`` values win, then the latest run."""

    spark: SparkSession
    path: str
    key: Sequence[str]
    order: Sequence[str]

    @property
    def _records(self) -> str:
        return f"{self.path.rstrip('/')}/records"

    def runs(self) -> list[tuple[int, str, int]]:
        """(number, folder, latest batch) of every finished run, in order; one short row each."""
        try:
            return sorted(tuple(r) for r in self.spark.read.parquet(self._records).select("run", "folder", "last_batch").collect())
        except AnalysisException:
            return []

    def last_applied_batch(self) -> int | None:
        """The latest month a finished run has written; None before the first run."""
        return max((batch for _, _, batch in self.runs()), default=None)

    def _latest_per_key(self, rows: DataFrame, columns: Sequence[str], *then: str) -> DataFrame:
        rest = [c for c in columns if c not in self.key and c not in self.order]
        ranking = F.struct(*self.order, *then, *rest) if self.order or then or rest else F.lit(1)
        return rows.groupBy(*self.key).agg(F.max_by(F.struct(*columns), ranking).alias("_r")).select("_r.*")

    def apply(self, rows: DataFrame, time_col: str | None = None) -> None:
        """Store the rows that are new or differ from the stored ones, as one run.

        With ``time_col`` they are partitioned by its calendar month.  The
        range partitioning keeps files few and splits a busy month by key.
        """
        done, columns = self.runs(), rows.columns
        pending = self._latest_per_key(rows, columns)
        if done:
            pending = pending.subtract(self.table().select(*columns))
        number, folder, seen = len(done) + 1, f"{self.path.rstrip('/')}/runs/{uuid.uuid4().hex}", Observation()
        batch = month_label(F.col(time_col)) if time_col else F.lit(UNDATED)
        labelled = pending.withColumns({"run": F.lit(number), "batch": batch}).observe(seen, F.count(F.lit(1)).alias("n"), F.max("batch").alias("last"))
        labelled.repartitionByRange("batch", *self.key).write.partitionBy("batch").parquet(folder)
        if seen.get["n"]:
            record = self.spark.range(1).select(F.lit(number).alias("run"), F.lit(folder).alias("folder"), F.lit(seen.get["last"]).alias("last_batch"))
            record.write.mode("append").parquet(self._records)

    def table(self, like: DataFrame | None = None) -> DataFrame:
        """The stored table: the winning row per key across finished runs; before the first row, an empty table like ``like``."""
        folders = [folder for _, folder, _ in self.runs()]
        if not folders and like is not None:
            return like.limit(0)
        if not folders:
            raise FileNotFoundError(f"nothing stored under {self.path}")
        first, *others = (self.spark.read.parquet(f) for f in folders)
        for other in others:
            first = first.unionByName(other)
        return self._latest_per_key(first, [c for c in first.columns if c not in ("run", "batch")], "run")


LAB_RESULT_KEY = ("visitid", "investigationid", "startdate")
LAB_RESULT_COLUMNS = ("visitid", "startdate", "investigationid", "result_num", "result", "centerid", "personellid", "regdate")


def lab_result_store(spark: SparkSession, path: str) -> KeyedStore:
    """Stored lab results: one row per (visit, test, sample date), latest entry time wins."""
    return KeyedStore(spark, path, LAB_RESULT_KEY, ("regdate",))


def upsert_lab_results(spark: SparkSession, visitstandard: DataFrame, path: str) -> DataFrame:
    """Merge lab entries into the store; returns the stored table."""
    store = lab_result_store(spark, path)
    store.apply(visitstandard.select(*LAB_RESULT_COLUMNS), "regdate")
    return store.table(like=visitstandard).select(*LAB_RESULT_COLUMNS)


VISIT_COLUMNS = (
    "visitid", "patientid", "visitdate", "patstatustid", "visitcenterid", "tocenterid",
    "patient_weight", "patient_heigth", "doctorid", "personellid", "createdate",
)


def upsert_registry(spark: SparkSession, patient: DataFrame, visit: DataFrame, path: str) -> DataFrame:
    """Bring the stored patients (by patientid) and visits (by visitid) up to the given extracts.

    Returns the stored visit table; the stored patient table is
    ``patient_store(spark, path).table()``.
    """
    patient_store(spark, path).apply(patient.where(F.col("patientid").isNotNull()))
    visits = KeyedStore(spark, f"{path.rstrip('/')}/visit", ("visitid",), ("createdate",))
    visits.apply(visit.where(F.col("visitid").isNotNull()).select(*VISIT_COLUMNS), "createdate")
    return visits.table(like=visit).select(*VISIT_COLUMNS)


def patient_store(spark: SparkSession, path: str) -> KeyedStore:
    """Stored patients: one row per patientid, of the latest run."""
    return KeyedStore(spark, f"{path.rstrip('/')}/patient", ("patientid",), ())
