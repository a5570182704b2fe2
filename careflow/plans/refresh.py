"""The patient-level cascade, kept current while entries for past days still arrive.

Each extract brings rows entered since the one before.  Their facts (last
visit, last viral load, treated or not) are merged into the stored ones: all
three are maxima, so what was received earlier is never read again, except to
match lab rows with visits that came in another extract.  Patients without new
entries keep their stored row.

Every extract's table is written to a folder of its own and counts once its
record is written, so a stopped run leaves nothing behind and a repeated
extract changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.config import CascadeProfile
from careflow.functions.expressions import last_order_key, null_or
from careflow.functions.recodes import vl_under
from careflow.operators import facts
from careflow.plans.cascade import CASCADE_COLUMNS, cohort_with_visits, stage_flags
from careflow.session import scratch_path
from careflow.sources.registry import Registry

# When a row of each event table was entered.
ENTERED = {"visit": "createdate", "visitstandard": "regdate", "arvpatient": "createdate"}
LAST_EXTRACT = 13


@dataclass
class CascadeStore:
    """Stored cascade tables, one per extract, below ``path``."""

    spark: SparkSession
    path: str
    profile: CascadeProfile = CascadeProfile()

    @property
    def _records(self) -> str:
        return f"{self.path.rstrip('/')}/records"

    def applied(self) -> list[tuple[int, str]]:
        """(number, folder) of every extract applied so far, in order; one short row each."""
        try:
            return sorted(tuple(r) for r in self.spark.read.parquet(self._records).select("extract", "folder").collect())
        except AnalysisException:
            return []

    def table(self) -> DataFrame:
        """The cascade after the last extract, as ``cascade_table`` gives it."""
        done = self.applied()
        if not done:
            raise ValueError(f"no extract was applied to {self.path}")
        return self.spark.read.parquet(done[-1][1]).where("listed").select(*CASCADE_COLUMNS)

    def apply(self, number: int, received: Registry | None, entered: Registry) -> None:
        """Bring the table up to extract ``number``; does nothing if that was done before.

        ``received`` has all event rows up to this extract, ``entered`` only its own.
        ``received`` may be None if the ``lab_visits`` of ``entered`` are already
        all those that this extract completes.
        """
        done = self.applied()
        if done and number <= done[-1][0]:
            return
        stored = self.spark.read.parquet(done[-1][1]).drop("changed") if done else self._before_any_entry(received or entered)
        new = self._new_facts(received if done else None, entered)
        folder = f"{self.path.rstrip('/')}/tables/{uuid.uuid4().hex}"
        self._merged(stored, new, everyone=not done).write.parquet(folder)
        record = self.spark.range(1).select(F.lit(number).alias("extract"), F.lit(folder).alias("folder"))
        record.write.mode("append").parquet(self._records)

    def _before_any_entry(self, reg: Registry) -> DataFrame:
        """Everyone who may be in the cascade, as if no event had been entered."""
        unseen = self.spark.createDataFrame([], "id long, last_vdate date, last_status int")
        people = cohort_with_visits(reg, self.profile, unseen).withColumns({
            "seen": F.lit(False), "listed": F.lit(False), "vl_date": F.lit(None).cast("date"), "vl_result": F.lit(None).cast("double"),
        })
        return people.withColumns(self._derived(F.lit(False))).select(*CASCADE_COLUMNS, "seen", "listed")

    def _new_facts(self, received: Registry | None, entered: Registry) -> DataFrame:
        """Facts per registration number from an extract's rows; a lab row and its visit may come in different extracts."""
        tests = (self.profile.codes.viral_load,)
        labs = entered.lab_visits(tests)
        if received:
            labs = received.with_table("visitstandard", entered.visitstandard).lab_visits(tests)
            labs = labs.unionByName(received.with_table("visit", entered.visit).lab_visits(tests))
        entered = entered.with_lab_visits(tests, labs)
        visits = facts.last_visit_cascade(entered, self.profile.visits_until)
        visits = visits.select("id", last_order_key(("last_vdate", True), ("last_status", True)).alias("new_visit"))
        tested = facts.latest_vl_in_year(entered, self.profile).select("id", last_order_key(("vl_date", False), ("vl_result", True)).alias("new_test"))
        treated = facts.on_treatment_cascade(entered, self.profile).withColumn("new_art", F.lit(True))
        return visits.join(tested, "id", "full").join(treated, "id", "full").withColumn("concerned", F.lit(True))

    def _derived(self, treated: Column) -> dict[str, Column]:
        return {"und1000": vl_under("vl_result", 1000, "Und1000"), "und200": vl_under("vl_result", 200, "Und200"), **stage_flags(treated)}

    def _merged(self, stored: DataFrame, new: DataFrame, everyone: bool) -> DataFrame:
        """The stored rows, those of concerned patients worked out anew, with ``changed``."""
        row = F.when(F.col("listed"), F.struct(*CASCADE_COLUMNS))
        rows = stored.withColumn("before", row).join(new, "id", "left").withColumn("concerned", F.lit(True) if everyone else F.col("concerned").isNotNull())
        same = rows.where("NOT concerned").select(*CASCADE_COLUMNS, "seen", "listed", F.lit(False).alias("changed"))
        visit = F.greatest(F.when(F.col("seen"), last_order_key(("last_vdate", True), ("last_status", True))), F.col("new_visit"))
        test = F.greatest(F.when(F.col("vl_date").isNotNull(), last_order_key(("vl_date", False), ("vl_result", True))), F.col("new_test"))
        anew = rows.where("concerned").withColumns({"visit": visit, "test": test, "art": (F.col("on_art") == "ART") | F.coalesce("new_art", F.lit(False))})
        anew = anew.withColumns({
            "seen": F.col("visit").isNotNull(), "last_vdate": F.col("visit.v0"), "last_status": F.col("visit.v1"),
            "vl_date": F.col("test.v0"), "vl_result": F.col("test.v1"),
        }).withColumns(self._derived(F.col("art")))
        anew = anew.withColumn("listed", null_or("last_status", F.col("last_status") != self.profile.codes.left_country))
        anew = anew.withColumn("changed", ~row.eqNullSafe(F.col("before")))
        return same.unionByName(anew.select(*same.columns))

    def log(self) -> DataFrame:
        """How each extract left the cascade, and how many patients it added, removed or changed."""
        done = self.applied()
        extracts = self.spark.createDataFrame([(n,) for n, _ in done], "extract int")
        counts = None
        for number, folder in done:
            rows = self.spark.read.parquet(folder).where("listed OR changed").select(F.lit(number).alias("extract"), "listed", "in_care", "on_art", "vl_done", "und1000", "und200", "changed")
            counts = rows if counts is None else counts.unionByName(rows)
        if counts is None:
            raise ValueError(f"no extract was applied to {self.path}")
        stages = {"in_care": ("in_care", "Incare"), "on_art": ("on_art", "ART"), "tested": ("vl_done", "VLDone"), "und1000": ("und1000", "Und1000"), "und200": ("und200", "Und200")}
        counts = counts.groupBy("extract").agg(
            F.count_if("listed").alias("diagnosed"), *[F.count_if(F.col("listed") & (F.col(c) == v)).alias(n) for n, (c, v) in stages.items()],
            F.count_if("changed").alias("changed"),
        )
        return extracts.join(counts, "extract", "left").fillna(0)


def _extract_of(table: str, year: int) -> Column:
    """The extract that brought a row of an event table.

    Extract 0 has what was entered by the end of ``year`` or without a date, 1 to
    12 what each month of the next year brought, 13 the rest.
    """
    entry = F.col(ENTERED[table])
    return F.when(F.year(entry) <= year, 0).when(F.year(entry) == year + 1, F.month(entry)).when(entry.isNull(), 0).otherwise(LAST_EXTRACT)


def _lab_visits_by_extract(reg: Registry, tests: tuple[int, ...], year: int) -> DataFrame:
    """Lab rows with the patient of their visit and the extract by which both had come."""
    labs = reg.visitstandard.where(F.col("investigationid").isin(*tests)).withColumn("_lab", _extract_of("visitstandard", year))
    visits = reg.visit.select("visitid", "patientid", _extract_of("visit", year).alias("_visit"))
    return labs.join(visits, "visitid").withColumn("extract", F.greatest("_lab", "_visit")).drop("_lab", "_visit")


def _stored_by_extract(rows: DataFrame, name: str) -> DataFrame:
    """Rows stored once in partitions by ``extract``, so that each extract reads only its own."""
    path = scratch_path(rows.sparkSession, f"{name}-by-extract")
    rows.write.partitionBy("extract").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def refresh_by_month(reg: Registry, path: str, profile: CascadeProfile = CascadeProfile()) -> CascadeStore:
    """Apply what was entered by the end of the reporting year, then each month of the next year, then the rest."""
    store = CascadeStore(reg.spark, path, profile)
    for name in ("codebook", "investigation"):
        reg.code_list(name)  # sized once here, not once per extract
    tests = (profile.codes.viral_load,)
    events = {t: _stored_by_extract(reg.table(t).withColumn("extract", _extract_of(t, profile.year)), t) for t in ("visit", "arvpatient")}
    labs = _stored_by_extract(_lab_visits_by_extract(reg, tests, profile.year), "lab-visits")
    for number in range(LAST_EXTRACT + 1):
        entered = reg
        for table, rows in events.items():
            entered = entered.with_table(table, rows.where(F.col("extract") == number).drop("extract"))
        store.apply(number, None, entered.with_lab_visits(tests, labs.where(F.col("extract") == number).drop("extract")))
    return store
