"""Session settings, checkpoint location and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the library is designed for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (a single patient can hold
# a large share of all dispensings) and turns joins into broadcast joins when
# a side proves small at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Streaming state (one row per patient) lives in RocksDB off the JVM heap,
    # with changelog checkpoints, so it can grow past executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` (runtime-settable keys only) to a session."""
    for k, v in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(k, v)
    return spark


def bound_text_batches(spark: SparkSession, size: str = "2m") -> None:
    """From now on the session hands rows to Python functions in batches of about ``size`` bytes, not of 10,000 rows.

    Every running task holds such a batch outside the JVM heap, and executors
    keep that memory afterwards, so long texts would add hundreds of megabytes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at storage all
    executors share.  Fails when it is unset rather than guessing a local path.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to all of the session's shuffle partitions.

    Adaptive execution merges shuffle partitions by their compressed size, and
    rows of a few numbers compress so well that one task would then hold many
    millions of them.  Rows dealt here stay in as many parts as
    ``spark.sql.shuffle.partitions`` says, and grouping or joining them by
    these keys needs no further shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/careflow-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    Reports reuse per-patient facts many times; a reliable checkpoint both
    avoids recomputing the event reductions and survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the checkpoint root and read it back.

    Used for large event-level inputs read by several jobs: unlike a
    checkpoint the stored copy is columnar, so each later read prunes columns
    and pushes filters into the scan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


T = TypeVar("T")


def run_concurrently(tasks: Mapping[str, Callable[[], T]], max_jobs: int = 8) -> dict[str, T]:
    """Run independent Spark actions as concurrent jobs of one application.

    Small report outputs are dominated by per-job scheduling; submitting them
    together lets the scheduler fill the cluster instead of running them one
    after another.
    """
    with ThreadPoolExecutor(max_workers=max_jobs) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a code list, given only after its size is checked.

    Counts at most ``max_rows + 1`` rows; beyond the bound the frame is
    returned unhinted and Spark picks a shuffle join.
    """
    n = df.limit(max_rows + 1).agg(F.count(F.lit(1))).first()[0]
    return F.broadcast(df) if n <= max_rows else df
